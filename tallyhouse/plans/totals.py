"""Control totals for auditing what a run rewrote and reconciling the stored fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.models.dashboard import TIER_COUNT_COLUMNS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def get_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the data status and totals from all three fact tables per user engagement month."""
    month = month_start("date").alias("month")
    user_totals = warehouse.user_engagement.read().groupBy("month", "_data_status")
    user_totals = user_totals.agg(
        F.max("_run_date").alias("written_on"),
        count("*").alias("user_rows"),
        count_if(is_power_user()).alias("power_rows"),
        F.sum("total_queries").alias("user_events"),
    )
    firm_totals = warehouse.firm_usage.read().groupBy(month)
    firm_totals = firm_totals.agg(F.sum("total_queries").alias("firm_events"))
    dashboard_totals = warehouse.platform_dashboard.read().groupBy(month)
    dashboard_totals = dashboard_totals.agg(
        F.sum("total_events").alias("dashboard_events"),
        F.sum(sum(map(col, TIER_COUNT_COLUMNS))).alias("tiered_users"),
    )
    return (
        user_totals.join(firm_totals, "month", "left")
        .join(dashboard_totals, "month", "left")
        .fillna(0)
    )


def get_partition_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, totals and latest run date for each fact table partition."""
    null_long = lit(None).cast("long")
    user_totals = _aggregate_by_period(
        warehouse.user_engagement, "total_queries", count_if(is_power_user()), null_long
    )
    firm_totals = _aggregate_by_period(
        warehouse.firm_usage, "total_queries", null_long, F.sum("arr_in_thousands")
    )
    dashboard_totals = _aggregate_by_period(
        warehouse.platform_dashboard, "total_events", F.sum("power_users"), null_long
    )
    return user_totals.union(firm_totals).union(dashboard_totals)


def _aggregate_by_period(
    table: Table, events_column: str, power_users: Column, total_arr: Column
) -> DataFrame:
    period = col(table.layout.partition_by[0]).alias("period")
    grouped = table.read().groupBy(lit(table.name).alias("table_name"), period)
    return grouped.agg(
        count("*").alias("row_count"),
        F.sum(events_column).alias("events"),
        power_users.alias("power_users"),
        total_arr.alias("total_arr"),
        F.max("_run_date").alias("written_on"),
    )
