"""Run all data quality check suites against the stored warehouse tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.defaults import FIRST_TESTED_DATE
from tallyhouse.models.dimensions import FIRM, USER
from tallyhouse.quality import suites
from tallyhouse.quality.checks import Check, run_checks
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def build(
    warehouse: Warehouse,
    run_date: date,
    since: date | None = None,
    logic_since: date = FIRST_TESTED_DATE,
) -> DataFrame:
    """Build a data quality report with one row per table and check.

    `since` prunes older partitions of the fact tables. Cross-column checks apply only to rows
    dated on or after `logic_since`.
    """
    dim_user = warehouse.dim_user.read()
    dim_firm = warehouse.dim_firm.read()
    user_checks = [
        *suites.user_engagement_column_checks(run_date),
        *suites.user_engagement_logic_checks(logic_since),
        *suites.user_engagement_foreign_key_checks(dim_user, dim_firm),
    ]
    firm_checks = suites.firm_usage_column_checks() + suites.firm_usage_logic_checks(
        logic_since
    )
    dashboard_checks = suites.dashboard_column_checks() + suites.dashboard_logic_checks(
        logic_since
    )
    reports = run_concurrently(
        warehouse.spark,
        partial(_run_table_checks, warehouse.dim_user, suites.dimension_checks(USER)),
        partial(_run_table_checks, warehouse.dim_firm, suites.dimension_checks(FIRM)),
        partial(
            _run_table_checks,
            warehouse.user_engagement,
            user_checks,
            since and since.replace(day=1),
        ),
        partial(_run_table_checks, warehouse.firm_usage, firm_checks, since),
        partial(
            _run_table_checks, warehouse.platform_dashboard, dashboard_checks, since
        ),
    )
    return reduce(DataFrame.union, reports)


def _run_table_checks(
    table: Table, checks: list[Check], since: date | None = None
) -> DataFrame:
    df = table.read_since(since)
    report = run_checks(df, checks + suites.audit_column_checks(df))
    return report.select(lit(table.name).alias("table_name"), "*")
