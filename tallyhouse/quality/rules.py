"""Table-driven data quality rules for the raw feeds."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.quality import checks
from tallyhouse.quality.checks import Check

INTEGER_TYPES = ("int", "bigint")

# The parent table column referenced by `has_parent` rules.
PARENT_KEY = "id"


def report(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule with its counts and status: pass, skipped, or severity on failure.

    Rules that cannot be applied to `tables` are skipped and have null counts. The rules are
    hand-written configuration, so they are collected to the driver to build the query plan. Rules
    on the same table share a scan.
    """
    checks_by_table = defaultdict(list)
    for rule in rules.collect():
        check = _parse_rule(rule, tables)
        if check:
            scope = col("created") >= rule.since_date if rule.since_date else None
            rule_check = replace(check, test_name=str(rule.rule_id), scope=scope)
            checks_by_table[rule.table_name].append(rule_check)

    results = [
        checks.run_checks(tables[name], table_checks).select(
            col("test_name").cast("long").alias("rule_id"), "rows_checked", "violations"
        )
        for name, table_checks in checks_by_table.items()
    ]
    null_long = lit(None).cast("long")
    result_template = rules.select(
        "rule_id", null_long.alias("rows_checked"), null_long.alias("violations")
    )
    status = (
        when(isnull("violations"), "skipped")
        .when(col("violations") == 0, "pass")
        .otherwise(col("severity"))
    )
    return rules.join(
        reduce(DataFrame.union, results, result_template.limit(0)), "rule_id", "left"
    ).select("rule_id", "rows_checked", "violations", status.alias("status"))


def _parse_rule(rule: Row, tables: Mapping[str, DataFrame]) -> Check | None:
    """Convert a rule to a check, or return None if the rule is invalid."""
    if rule.table_name not in tables or not rule.column_names:
        return None
    dtypes = dict(tables[rule.table_name].dtypes)
    column = rule.column_names[0]
    dtype = dtypes.get(column)
    parent_df = tables.get(rule.parent_table)
    has_parent_key = parent_df is not None and PARENT_KEY in parent_df.columns
    match rule.rule_kind:
        case "not_null" if dtype:
            return checks.not_null(column)
        case "unique" if dtypes.keys() >= set(rule.column_names):
            return checks.unique(*dict.fromkeys(rule.column_names))
        case "accepted_values" if dtype == "string" and rule.accepted:
            return checks.accepted_values(column, rule.accepted)
        case "in_range" if dtype in INTEGER_TYPES:
            return checks.in_range(column, rule.min_value, rule.max_value)
        case "has_parent" if dtype in INTEGER_TYPES and has_parent_key:
            return checks.has_parent(column, parent_df, PARENT_KEY)
    return None
