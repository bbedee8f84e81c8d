"""Linear regression of the next month's power score on the current month's behaviours."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.learning.features import log_documents, next_score


def fit(user_months: DataFrame, last_month: date) -> DataFrame:
    """Fit least-squares coefficients for the next month's score on the months before `last_month`.

    A single aggregation builds the normal equations, and only that small system is solved on the
    driver. Returns the minimum-norm solution if terms are collinear.
    """
    terms = {
        "intercept": lit(1),
        "active_days": col("active_days"),
        "log_documents": log_documents(),
        "uses_assistant": col("assistant_queries") > 0,
        "uses_vault": col("vault_queries") > 0,
        "uses_workflow": col("workflow_queries") > 0,
        "had_low_rating": col("low_ratings") > 0,
    }
    columns = {**terms, "target": next_score()}
    observations = user_months.select(
        "month", *(value.cast("double").alias(name) for name, value in columns.items())
    ).filter(col("month") < last_month)
    row_count, gram_matrix = _cross_products(observations.drop("month"))
    solution = np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-12
    )[0]
    coefficients = {
        "term": list(terms),
        "coefficient": solution if row_count else pa.nulls(len(terms), pa.float64()),
        "observations": [row_count] * len(terms),
    }
    return user_months.sparkSession.createDataFrame(pa.table(coefficients))


def _cross_products(df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and the Gram matrix (`X.T @ X`) of the columns."""
    pairs = combinations_with_replacement(df.columns, 2)
    row_count, *sums = df.selectExpr(
        "count(*)", *(f"sum({a} * {b})" for a, b in pairs)
    ).first()
    upper = np.zeros((len(df.columns),) * 2)
    if row_count:
        upper[np.triu_indices_from(upper)] = sums
    return row_count, upper + np.triu(upper, 1).T
