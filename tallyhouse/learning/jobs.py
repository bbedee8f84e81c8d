"""Machine learning jobs. Those that compare months use only complete months up to `run_date`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import last_month_end, previous_month_start
from tallyhouse.learning import forecasts, propensity, regression, segments
from tallyhouse.models.dimensions import FIRM
from tallyhouse.models.views import LazyViews
from tallyhouse.sources.feeds import EVENTS


def power_user_churn_model(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict which power users lose that status, for the last month whose outcome is known."""
    views = LazyViews(spark, input_dir, last_month_end(run_date))
    scored = propensity.churn(
        views.user_months, views.signups, previous_month_start(views.run_date)
    )
    return scored.toDF("user_id", "churned", "churn_probability")


def power_user_conversion_model(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict which users become power users, for the last month whose outcome is known."""
    views = LazyViews(spark, input_dir, last_month_end(run_date))
    scored = propensity.conversion(
        views.user_months, views.signups, previous_month_start(views.run_date)
    )
    return scored.toDF("user_id", "converted", "conversion_probability")


def power_score_drivers(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the linear effect of each behaviour on the next month's power score."""
    views = LazyViews(spark, input_dir, last_month_end(run_date))
    return regression.fit(views.user_months, views.run_date.replace(day=1))


def user_behavior_segments(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster users into five segments and return each user's feature usage mix and segment."""
    return segments.assign(
        segments.feature_mix(EVENTS.read(spark, input_dir), run_date)
    )


def tier_mix_projection(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project the tier mix of existing users for each of the next twelve months."""
    views = LazyViews(spark, input_dir, last_month_end(run_date))
    return forecasts.project_tier_mix(views.user_months, views.run_date)


def lifetime_value_forecast(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE, horizon: int = 12
) -> DataFrame:
    """Forecast the revenue from each current power user, at current contract values."""
    views = LazyViews(spark, input_dir, last_month_end(run_date))
    current_firms = LazyViews(spark, input_dir, run_date).current(FIRM)
    run_rates = forecasts.compute_run_rates(views.events, current_firms, views.run_date)
    return forecasts.forecast_power_user_value(
        views.user_months, views.signups, run_rates, views.run_date, horizon
    )
