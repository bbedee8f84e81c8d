"""DuckDB reference queries that give tests the expected output of the build and refresh jobs."""

from datetime import date

from tallyhouse.defaults import (
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    CATCH_UP_DATE,
    FIRST_RUN_DATE,
    ROLLOVER_DATES,
    RUN_DATE,
)
from tallyhouse.ingest.csv_format import FORMATS
from tallyhouse.ingest.sql import parsed_lines
from tallyhouse.models.sql import MODELS, THIS_MONTH, TODAY, models
from tallyhouse.sources.feeds import TYPED_FEEDS

FIRST_RUN_DATE_SQL = f"DATE '{FIRST_RUN_DATE}'"


def _models_as_received(day: date) -> str:
    feeds = (
        f"(FROM {feed.name} WHERE received_at::DATE <= DATE '{day}')"
        for feed in TYPED_FEEDS
    )
    return models(day, *feeds)


FIRST_RUN_MODELS = _models_as_received(FIRST_RUN_DATE)

CAUGHT_UP_MODELS = models(
    CATCH_UP_DATE,
    *(
        f"(FROM {fmt.feed.name} UNION ALL BY NAME FROM ({parsed_lines(fmt)}) WHERE accepted)"
        for fmt in FORMATS
    ),
)

# Maps each table name to its (date column, event count column).
TABLES = {
    "dim_user": ("effective_start_date", None),
    "dim_firm": ("effective_start_date", None),
    "user_engagement": ("month", "total_queries"),
    "firm_usage": ("date", "total_queries"),
    "platform_dashboard": ("date", "total_events"),
}


def _table_stats_sql(**table_queries: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, min({date_col}) AS first_date,
            max({date_col}) AS last_date,
            {f"coalesce(sum({count_col}), 0)" if count_col else "NULL"}::BIGINT AS events
        FROM {f"({table_queries[name]})" if name in table_queries else name}"""
        for name, (date_col, count_col) in TABLES.items()
    )


def _row_count_comparison_sql(before_sql: str, after_sql: str) -> str:
    return f"""
SELECT table_name, b.row_count AS rows_before, a.row_count AS rows_after, a.events
FROM ({before_sql}) b JOIN ({after_sql}) a USING (table_name)
"""


def _incremental_refresh_sql(table: str, predicate: str) -> str:
    """Return SQL taking rows matching `predicate` from the second run, the rest from the first."""
    return f"""
WITH earlier AS ({FIRST_RUN_MODELS} FROM {table}), later AS ({MODELS} FROM {table})
SELECT *, {FIRST_RUN_DATE_SQL} AS written_on FROM earlier WHERE NOT ({predicate})
UNION ALL SELECT *, {TODAY} FROM later WHERE {predicate}
"""


def _latest_upsert_sql(entity: str) -> str:
    return f"""
WITH earlier AS ({FIRST_RUN_MODELS} FROM dim_{entity} WHERE is_current),
later AS ({MODELS} FROM dim_{entity} WHERE is_current)
SELECT DISTINCT ON ({entity}_id) * REPLACE ({entity}_id || '_1' AS {entity}_dim_key)
FROM (
    SELECT *, {FIRST_RUN_DATE_SQL} AS written_on FROM earlier
    UNION ALL SELECT *, {TODAY} FROM later
    WHERE effective_start_date >= ALL (SELECT effective_start_date FROM earlier))
WHERE effective_start_date >= DATE '1900-01-01'
ORDER BY {entity}_id, written_on DESC
"""


_FROM_WATERMARK = "date >= ALL (SELECT date FROM earlier)"
_USER_ENGAGEMENT = _incremental_refresh_sql("user_engagement", f"month = {THIS_MONTH}")
_FIRM_USAGE = _incremental_refresh_sql("firm_usage", _FROM_WATERMARK)
_DASHBOARD = _incremental_refresh_sql("platform_dashboard", _FROM_WATERMARK)

# An incrementally merged dimension must match a full rebuild.
DIM_USER_BUILD = DIM_USER_MERGE = f"{MODELS} FROM dim_user"

DIM_FIRM_BUILD = DIM_FIRM_MERGE = f"{MODELS} FROM dim_firm"

USER_ENGAGEMENT_BUILD = f"{MODELS} FROM user_engagement"

FIRM_USAGE_BUILD = f"{MODELS} FROM firm_usage"

PLATFORM_DASHBOARD_BUILD = f"{MODELS} FROM platform_dashboard"

DIM_USER_LATEST_UPSERT = _latest_upsert_sql("user")

DIM_FIRM_LATEST_UPSERT = _latest_upsert_sql("firm")

USER_ENGAGEMENT_MONTH_REFRESH = f"""
SELECT user_id, firm_id, month, user_created_date, total_queries, power_user_score,
    if(month = {THIS_MONTH}, 'current_month', 'historical_month') AS _data_status, written_on
FROM ({_USER_ENGAGEMENT})
"""

FIRM_USAGE_INCREMENTAL = f"""
SELECT firm_id, date, total_queries, active_users, firm_size, daily_adoption_rate, written_on
FROM ({_FIRM_USAGE})
"""

PLATFORM_DASHBOARD_INCREMENTAL = f"""
SELECT date, total_events, unique_users, unique_firms, total_documents, overall_avg_feedback,
    written_on
FROM ({_DASHBOARD})
"""

FIRM_USAGE_LATE_REPAIR = f"""
SELECT firm_id, date, a.total_queries, a.active_users, a.firm_size, a.arr_in_thousands,
    CASE WHEN b.total_queries IS NULL THEN 'inserted'
        WHEN (a.total_queries, a.active_users, a.firm_size, a.arr_in_thousands) IS DISTINCT FROM
            (b.total_queries, b.active_users, b.firm_size, b.arr_in_thousands) THEN 'updated'
        ELSE 'unchanged' END AS repair
FROM ({FIRM_USAGE_BUILD}) a LEFT JOIN ({FIRST_RUN_MODELS} FROM firm_usage) b USING (firm_id, date)
"""

WAREHOUSE_FULL_REFRESH = MODELS + _table_stats_sql()

WAREHOUSE_DAILY_RUN = _row_count_comparison_sql(
    FIRST_RUN_MODELS + _table_stats_sql(),
    _table_stats_sql(
        dim_user=DIM_USER_MERGE,
        dim_firm=DIM_FIRM_MERGE,
        user_engagement=_USER_ENGAGEMENT,
        firm_usage=_FIRM_USAGE,
        platform_dashboard=_DASHBOARD,
    ),
)

WAREHOUSE_FILE_CATCH_UP = _row_count_comparison_sql(
    WAREHOUSE_FULL_REFRESH, CAUGHT_UP_MODELS + _table_stats_sql()
)

WAREHOUSE_RESUME = f"""
SELECT table_name, row_count, events,
    if(table_name IN ('firm_usage', 'platform_dashboard'), 2, 1) AS attempt
FROM ({WAREHOUSE_FULL_REFRESH})
"""


def _partition_totals_sql(models_sql: str, run_date: date) -> str:
    """Return SQL for the three fact tables' partition totals after a rebuild on `run_date`."""
    return f"""{models_sql}
SELECT *, DATE '{run_date}' AS written_on FROM (
    SELECT 'user_engagement' AS table_name, month AS period, count(*) AS row_count,
        sum(total_queries)::BIGINT AS events,
        count(*) FILTER (power_user_tier = 'Power User') AS power_users, NULL::BIGINT AS total_arr,
        NULL::BIGINT AS tiered
    FROM user_engagement GROUP BY month
    UNION ALL SELECT 'firm_usage', date, count(*), sum(total_queries)::BIGINT, NULL,
        sum(arr_in_thousands)::BIGINT, NULL
    FROM firm_usage GROUP BY date
    UNION ALL SELECT 'platform_dashboard', date, 1, total_events, power_users, NULL, unique_users
    FROM platform_dashboard)
"""


def _rollover_sql(*run_dates: date) -> str:
    """Return SQL for successive runs that each rebuild only partitions from their start date on."""
    ctes = [
        f"run_0 AS MATERIALIZED ({_partition_totals_sql(_models_as_received(run_dates[0]), run_dates[0])})"
    ]
    for index, day in enumerate(run_dates[1:], 1):
        firm_start, dashboard_start = (
            f"""(SELECT coalesce(max(period) - 1, DATE '0001-01-01') FROM run_{index - 1}
                WHERE table_name = '{name}')"""
            for name in ("firm_usage", "platform_dashboard")
        )
        start = f"""CASE table_name WHEN 'firm_usage' THEN {firm_start}
            WHEN 'platform_dashboard' THEN {dashboard_start}
            ELSE date_trunc('month', least({firm_start}, {dashboard_start})) END"""
        ctes.append(
            f"""run_{index} AS MATERIALIZED (FROM run_{index - 1} WHERE period < {start}
            UNION ALL FROM ({_partition_totals_sql(_models_as_received(day), day)}) WHERE period >= {start})"""
        )
    queries = (
        f"SELECT DATE '{day}' AS run_date, * FROM run_{n}"
        for n, day in enumerate(run_dates)
    )
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(queries)}"


_BACKFILL_PREDICATE = f"""period BETWEEN if(table_name = 'user_engagement',
    DATE '{BACKFILL_FIRST_DAY.replace(day=1)}', DATE '{BACKFILL_FIRST_DAY}')
    AND DATE '{BACKFILL_LAST_DAY}'"""

WAREHOUSE_BACKFILL = f"""
SELECT * EXCLUDE (tiered) FROM (
    FROM ({_partition_totals_sql(FIRST_RUN_MODELS, FIRST_RUN_DATE)}) WHERE NOT ({_BACKFILL_PREDICATE})
    UNION ALL FROM ({_partition_totals_sql(MODELS, RUN_DATE)}) WHERE {_BACKFILL_PREDICATE})
"""

WAREHOUSE_MONTH_ROLLOVER = f"""
SELECT run_date, month,
    if(month = date_trunc('month', run_date), 'current_month', 'historical_month') AS _data_status,
    max(written_on) FILTER (of_users) AS written_on, max(row_count) FILTER (of_users) AS user_rows,
    max(power_users) FILTER (of_users) AS power_rows, max(events) FILTER (of_users) AS user_events,
    sum(if(table_name = 'firm_usage', events, 0))::BIGINT AS firm_events,
    sum(if(table_name = 'platform_dashboard', events, 0))::BIGINT AS dashboard_events,
    coalesce(sum(tiered), 0)::BIGINT AS tiered_users
FROM (
    SELECT *, date_trunc('month', period)::DATE AS month, table_name = 'user_engagement' AS of_users
    FROM ({_rollover_sql(*ROLLOVER_DATES, RUN_DATE)}))
GROUP BY run_date, month HAVING bool_or(of_users)
"""
