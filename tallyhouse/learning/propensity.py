"""Propensity models for crossing the power user threshold, in either direction, within a month."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, explode, lit, size

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.learning.features import with_predictors
from tallyhouse.sources.scratch import cached, materialize

# Ridge penalty strength, measured in training examples. Its effect shrinks as the data grows.
PRIOR_WEIGHT = 2.0


def churn(user_months: DataFrame, signups: DataFrame, month: date) -> DataFrame:
    """Predict the `probability` that each power user in `month` loses that status a month later."""
    return _predict_threshold_crossings(
        with_predictors(user_months, signups).filter(is_power_user()), month
    )


def conversion(user_months: DataFrame, signups: DataFrame, month: date) -> DataFrame:
    """Predict the `probability` that a non-power user in `month` is a power user a month later."""
    return _predict_threshold_crossings(
        with_predictors(user_months, signups).filter(~is_power_user()), month
    )


def _predict_threshold_crossings(population: DataFrame, month: date) -> DataFrame:
    """Fit a logistic regression on the months before `month` and score that month.

    All training labels are known by the end of `month`, so no later data leaks into the model.
    `crossed` is the actual outcome, as far as the input shows. One synthetic example per class,
    with mean feature values, keeps the fit defined when a class is missing or there is no
    training data.
    """
    crossed = is_power_user() != is_power_user("next_score")
    examples = materialize(
        population.filter(col("month") <= month).withColumn("crossed", crossed),
        "examples",
    )
    is_train = col("month") < month
    num_train, num_features = examples.agg(
        count_if(is_train), F.max(size("predictors"))
    ).first()
    observed = examples.filter(is_train).select(
        "predictors", crossed.cast("double").alias("label")
    )
    means = (
        zero_if_null(avg(col("predictors")[index]))
        for index in range(num_features or 1)
    )
    synthetic = observed.agg(array(*means)).withColumn(
        "label", explode(lit([0.0, 1.0]))
    )
    features = array_to_vector("predictors")
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=PRIOR_WEIGHT / (num_train + 2),
        predictionCol="probability",
    )
    with cached(observed.union(synthetic).withColumn("features", features)) as training:
        model = regression.fit(training)
    scored = model.transform(
        examples.filter(~is_train).withColumn("features", features)
    )
    return scored.select("user_id", "crossed", "probability")
