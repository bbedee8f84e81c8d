"""DataFrame quality checks that run in batches and report violation counts instead of raising."""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import zero_if_null, sum_where

# Spark allows 64 columns in grouping sets; one is shared by all row-level checks.
CHECKS_PER_PASS = 63


class ViolationUnit(Enum):
    """What a check counts as one violation."""

    ROWS = auto()  # A row where `probe` is true
    VALUES = auto()  # A distinct non-null `probe` value
    REPEATS = auto()  # A non-null `probe` value that occurs more than once
    ORPHANS = (
        auto()
    )  # A row whose `probe` value is null or missing from the parent table


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check. If `scope` is set, only matching rows are checked and counted."""

    test_name: str
    column_name: str
    probe: Column
    counts: ViolationUnit = ViolationUnit.ROWS
    severity: str = "error"
    scope: Column | None = None
    parents: DataFrame | None = None


def not_null(*columns: str) -> Check:
    any_null = reduce(operator.or_, (isnull(column) for column in columns))
    return Check("not_null", ",".join(columns), any_null)


def non_negative(column: str) -> Check:
    return Check("non_negative", column, expr(f"`{column}` < 0"))


def in_range(column: str, min_value: float | None, max_value: float | None) -> Check:
    """Check that values are within inclusive bounds. None means unbounded. Nulls pass."""
    bounds = {"<": min_value, ">": max_value}
    out_of_range = [
        f"`{column}` {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    return Check("in_range", column, expr(" OR ".join(out_of_range) or "false"))


def date_order(start_column: str, end_column: str) -> Check:
    return Check(
        "date_order",
        f"{start_column},{end_column}",
        col(start_column) > col(end_column),
    )


def accepted_values(column: str, values: Sequence, severity: str = "error") -> Check:
    """Build a check that counts distinct values not in `values`. Nulls pass."""
    value = col(column)
    invalid_value = when(~value.isin([v for v in values if v is not None]), value)
    return Check(
        "accepted_values", column, invalid_value, ViolationUnit.VALUES, severity
    )


def unique(*columns: str, where: Column | None = None) -> Check:
    """Build a check that counts duplicate keys in rows matching `where`. Keys with nulls pass."""
    all_not_null = reduce(operator.and_, (isnotnull(column) for column in columns))
    key = when(
        all_not_null if where is None else all_not_null & where, struct(*columns)
    )
    return Check("unique", ",".join(columns), key, ViolationUnit.REPEATS)


def has_parent(column: str, parent_df: DataFrame, parent_key: str) -> Check:
    """Build a check that counts rows whose foreign key is null or missing from `parent_df`."""
    parent_ids = parent_df.select(col(parent_key).alias("parent"))
    return Check(
        "has_parent", column, col(column), ViolationUnit.ORPHANS, parents=parent_ids
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: names, `rows_checked`, `violations`, `passed` and `severity`.

    Single-table checks share one scan of `df` per batch of `CHECKS_PER_PASS`.
    """
    single_table_checks = [
        check for check in checks if check.counts is not ViolationUnit.ORPHANS
    ]
    reports = [
        _run_single_pass_checks(
            df, single_table_checks[start : start + CHECKS_PER_PASS]
        )
        for start in range(0, len(single_table_checks), CHECKS_PER_PASS)
    ]
    reports += [
        _run_foreign_key_check(df, check)
        for check in checks
        if check.counts is ViolationUnit.ORPHANS
    ]
    return reduce(DataFrame.union, reports)


def _run_single_pass_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the checks with grouping sets: one per key, and one for all row-level flags.

    Flag combinations have low cardinality, so partial aggregation shrinks that set before the
    shuffle.
    """
    flags: list[Column] = []
    keys: dict[str, Column] = {}

    def register_row_count(flag: Column) -> str:
        flags.append(flag)
        return f"coalesce(sum(n) FILTER (WHERE flags[{len(flags) - 1}]), 0)"

    def register_distinct_count(key: Column, min_occurrences: int) -> str:
        name = f"key_{len(keys)}"
        keys[name] = key.alias(name)
        return f"count({name}) FILTER (WHERE n >= {min_occurrences})"

    total_rows_expr = register_row_count(lit(True))
    count_exprs = []
    for check in checks:
        has_scope = check.scope is not None
        check_expr = when(check.scope, check.probe) if has_scope else check.probe
        count_exprs.append(
            register_row_count(check.scope) if has_scope else total_rows_expr
        )
        if check.counts is ViolationUnit.ROWS:
            count_exprs.append(register_row_count(check_expr))
        else:
            count_exprs.append(
                register_distinct_count(
                    check_expr, 2 if check.counts is ViolationUnit.REPEATS else 1
                )
            )

    evaluated = df.select(array(*flags).alias("flags"), *keys.values())
    grouping_sets = [[column] for column in evaluated.columns]
    group_counts = evaluated.groupingSets(grouping_sets, *evaluated.columns).agg(
        count("*").alias("n")
    )
    return _build_report(
        group_counts.selectExpr(f"array({', '.join(count_exprs)}) AS totals"), checks
    )


def _run_foreign_key_check(df: DataFrame, check: Check) -> DataFrame:
    """Count orphan rows, pre-aggregating by key to avoid join skew."""
    if check.scope is not None:
        df = df.filter(check.scope)
    key_counts = df.groupBy(check.probe.alias("value")).agg(count("*").alias("n"))
    joined = key_counts.join(
        check.parents.distinct(), col("value") == col("parent"), "left"
    )
    totals = array(zero_if_null(F.sum("n")), sum_where(isnull("parent"), "n"))
    return _build_report(joined.agg(totals.alias("totals")), [check])


def _build_report(totals: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Explode a single row of (rows checked, violations) pairs into one report row per check."""
    metadata_json = json.dumps(
        [(check.test_name, check.column_name, check.severity) for check in checks]
    )
    exploded_metadata = posexplode(
        from_json(lit(metadata_json), "array<array<string>>")
    )
    return totals.select(
        "totals", exploded_metadata.alias("place", "names")
    ).selectExpr(
        "names[0] AS test_name",
        "names[1] AS column_name",
        "totals[2 * place] AS rows_checked",
        "totals[2 * place + 1] AS violations",
        "totals[2 * place + 1] = 0 AS passed",
        "names[2] AS severity",
    )
