"""DuckDB reference queries used to test the output of the data quality jobs."""

from collections.abc import Iterable

from tallyhouse.defaults import FIRST_TESTED_DATE
from tallyhouse.functions import labels
from tallyhouse.models import dashboard
from tallyhouse.models.sql import (
    HEALTH_LABEL,
    MODELS,
    USAGE_PATTERN,
    THIS_MONTH,
    TODAY,
    label,
)
from tallyhouse.sources.feeds import TYPED_FEEDS

# (test name, column name, SQL aggregate that counts violations)
Test = tuple[str, str, str]


def _predicate_tests(name: str, condition: str, columns: str) -> list[Test]:
    return [(name, c, f"count(*) FILTER ({c} {condition})") for c in columns.split()]


def _accepted_values_test(column: str, scale: labels.LabelScale) -> Test:
    violations = f"count(DISTINCT {column}) FILTER ({column} NOT IN {scale.labels})"
    return "accepted_values", column, violations


def _duplicate_count_sql(relation: str, columns: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM {relation} GROUP BY {columns} HAVING count(*) > 1))"


def _column_report_sql(relation: str, tests: Iterable[Test]) -> str:
    results = ", ".join(
        f"{{test_name: '{name}', column_name: '{column}', rows_checked: count(*), "
        f"violations: {violations}}}"
        for name, column, violations in tests
    )
    return f"""
SELECT *, violations = 0 AS passed
FROM (SELECT unnest(results, recursive := true) FROM (SELECT [{results}] AS results FROM {relation}))
"""


def _named_report_sql(relation: str, **failure_conditions: str) -> str:
    tests = (
        (name, "", f"count(*) FILTER ({condition})")
        for name, condition in failure_conditions.items()
    )
    return (
        f"SELECT * EXCLUDE (column_name) FROM ({_column_report_sql(relation, tests)})"
    )


def _dimension_report_sql(entity: str) -> str:
    relation = f"""(
        SELECT *, {entity}_id AS id, {entity}_dim_key AS dim_key,
            lead(effective_start_date) OVER history AS next_start,
            row_number() OVER history AS number,
            count(*) FILTER (is_current) OVER (PARTITION BY {entity}_id) AS currents,
            row_number() OVER (PARTITION BY {entity}_dim_key) AS occurrence
        FROM dim_{entity}
        WINDOW history AS (PARTITION BY {entity}_id ORDER BY effective_start_date))"""
    report = _named_report_sql(
        relation,
        not_null="id || effective_start_date::TEXT || effective_end_date || is_current || dim_key"
        " IS NULL",
        unique_key="occurrence = 2",
        date_order="effective_start_date > effective_end_date",
        one_current="number = 1 AND currents <> 1",
        contiguous="next_start <> effective_end_date + 1",
    )
    return f"SELECT 'dim_{entity}' AS table_name, * FROM ({report})"


DIMENSION_TESTS = f"{MODELS} {_dimension_report_sql('user')} UNION ALL {_dimension_report_sql('firm')}"

_AMOUNT_COLUMNS = """total_queries total_documents_processed assistant_queries vault_queries
    workflow_queries avg_documents_per_query"""

USER_ENGAGEMENT_TESTS = MODELS + _column_report_sql(
    "user_engagement",
    [
        *_predicate_tests(
            "not_null",
            "IS NULL",
            "user_id firm_id month engagement_level usage_pattern",
        ),
        *_predicate_tests(
            "not_null", "IS NULL", "quality_level power_user_tier tenure_band"
        ),
        *_predicate_tests(
            "non_negative", "< 0", f"months_since_creation {_AMOUNT_COLUMNS}"
        ),
        *_predicate_tests("in_range", "NOT BETWEEN 1 AND 3", "unique_event_types"),
        *_predicate_tests("in_range", "NOT BETWEEN 1 AND 5", "avg_feedback_score"),
        *_predicate_tests("in_range", "NOT BETWEEN 0 AND 31", "active_days"),
        *_predicate_tests(
            "in_range",
            "NOT BETWEEN 0 AND 100",
            "active_days_weight document_volume_weight",
        ),
        *_predicate_tests(
            "in_range",
            "NOT BETWEEN 0 AND 100",
            "feature_breadth_weight power_user_score",
        ),
        _accepted_values_test("engagement_level", labels.ENGAGEMENT_LEVEL),
        _accepted_values_test("power_user_tier", labels.POWER_TIER),
        _accepted_values_test("tenure_band", labels.TENURE_BAND),
        (
            "unique",
            "user_id",
            _duplicate_count_sql(
                f"user_engagement WHERE month = {THIS_MONTH}", "user_id"
            ),
        ),
    ],
)

_FIRM_USAGE_REPORT = _column_report_sql(
    "firm_usage",
    [
        *_predicate_tests(
            "not_null", "IS NULL", "firm_id date firm_health_status firm_maturity_stage"
        ),
        *_predicate_tests(
            "not_null", "IS NULL", "firm_size_category arr_tier firm_usage_pattern"
        ),
        *_predicate_tests("not_null", "IS NULL", "adoption_level"),
        *_predicate_tests(
            "non_negative", "< 0", "firm_size arr_in_thousands days_since_firm_creation"
        ),
        *_predicate_tests(
            "non_negative", "< 0", f"active_users unique_users {_AMOUNT_COLUMNS}"
        ),
        *_predicate_tests("in_range", "NOT BETWEEN 1 AND 5", "avg_feedback_score"),
        *_predicate_tests("in_range", "NOT BETWEEN 0 AND 100", "daily_adoption_rate"),
        _accepted_values_test("firm_health_status", labels.FIRM_HEALTH),
        ("unique", "firm_id,date", _duplicate_count_sql("firm_usage", "firm_id, date")),
    ],
)

FIRM_USAGE_TESTS = f"""{MODELS}
SELECT *, if(test_name = 'accepted_values', 'warn', 'error') AS severity FROM ({_FIRM_USAGE_REPORT})
"""

_REQUIRED_COLUMNS = "date usage_volume_category"
_RATING_COLUMNS = "overall_avg_feedback avg_user_feedback avg_firm_feedback"
_PERCENT_COLUMNS = " ".join(
    c for c in dashboard.COLUMNS if c.endswith(("_rate", "_percent", "_score"))
)
_CATEGORIZED_COLUMNS = (
    f"{_REQUIRED_COLUMNS} {_RATING_COLUMNS} {_PERCENT_COLUMNS}".split()
)
_OTHER_COLUMNS = " ".join(
    column for column in dashboard.COLUMNS if column not in _CATEGORIZED_COLUMNS
)

DASHBOARD_TESTS = MODELS + _column_report_sql(
    "platform_dashboard",
    [
        *_predicate_tests("not_null", "IS NULL", _REQUIRED_COLUMNS),
        ("unique", "date", _duplicate_count_sql("platform_dashboard", "date")),
        *_predicate_tests("in_range", "NOT BETWEEN 1 AND 5", _RATING_COLUMNS),
        *_predicate_tests("in_range", "NOT BETWEEN 0 AND 100", _PERCENT_COLUMNS),
        *_predicate_tests("non_negative", "< 0", _OTHER_COLUMNS),
    ],
)

_USER_LOGIC_REPORT = _named_report_sql(
    f"user_engagement WHERE month >= '{FIRST_TESTED_DATE}'",
    engagement_label="engagement_level <> "
    + label(labels.ENGAGEMENT_LEVEL, "total_queries", "active_days"),
    pattern_label=f"usage_pattern <> {USAGE_PATTERN}",
    tenure="months_since_creation < 0",
    date_order="user_created_date > month",
    feedback_range="avg_feedback_score NOT BETWEEN 1 AND 5",
    document_counts="total_documents_processed <> 0 AND avg_documents_per_query <= 0",
)

_FIRM_LOGIC_REPORT = _named_report_sql(
    f"firm_usage WHERE date >= '{FIRST_TESTED_DATE}'",
    health_label=f"firm_health_status <> {HEALTH_LABEL}",
    type_totals="assistant_queries + vault_queries + workflow_queries <> total_queries",
    user_counts="active_users NOT BETWEEN 0 AND unique_users",
)

_DASHBOARD_LOGIC_REPORT = _named_report_sql(
    f"platform_dashboard WHERE date >= '{FIRST_TESTED_DATE}'",
    share_sum="round(assistant_percent + vault_percent + workflow_percent, 2)"
    " NOT BETWEEN 99 AND 101",
)

BUSINESS_LOGIC_TESTS = MODELS + " UNION ALL ".join(
    (_USER_LOGIC_REPORT, _FIRM_LOGIC_REPORT, _DASHBOARD_LOGIC_REPORT)
)

_PARENT_REPORT = _column_report_sql(
    """user_engagement e
    LEFT JOIN dim_user ON dim_user.is_current AND dim_user.user_id = e.user_id
    LEFT JOIN dim_firm ON dim_firm.is_current AND dim_firm.firm_id = e.firm_id""",
    [
        ("has_parent", "user_id", "count(*) - count(user_dim_key)"),
        ("has_parent", "firm_id", "count(*) - count(firm_dim_key)"),
    ],
)

ENGAGEMENT_PARENT_TESTS = (
    f"{MODELS} SELECT *, 'error' AS severity FROM ({_PARENT_REPORT})"
)

# Represent each feed row as a map from column name to text so rules can look up columns by name.
_FEED_ROWS = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS table_name, created::DATE AS day, "
    f"map({list(feed.columns)}, [{', '.join(f'{c}::TEXT' for c in feed.columns)}]) AS cells "
    f"FROM {feed.name}"
    for feed in TYPED_FEEDS
)

_FEED_TYPES = ", ".join(f"('{feed.name}', MAP {feed.columns})" for feed in TYPED_FEEDS)

FEED_RULE_REPORT = f"""
WITH feed_rows AS ({_FEED_ROWS}),
usable AS (
    FROM check_rules JOIN (VALUES {_FEED_TYPES}) feeds(table_name, types) USING (table_name)
    WHERE CASE rule_kind
        WHEN 'not_null' THEN types[column_names[1]] IS NOT NULL
        WHEN 'unique' THEN list_bool_and([types[c] IS NOT NULL FOR c IN column_names])
        WHEN 'accepted_values' THEN types[column_names[1]] = 'string' AND len(accepted) > 0
        WHEN 'in_range' THEN types[column_names[1]] LIKE '%int'
        WHEN 'has_parent' THEN types[column_names[1]] LIKE '%int'
            AND parent_table IN ('user_feed', 'firm_feed') END),
tallies AS (
    SELECT rule_id, cells[column_names[1]] AS value,
        if(rule_kind = 'unique', [cells[c] FOR c IN column_names], NULL) AS combination,
        count(*) AS n
    FROM usable JOIN feed_rows USING (table_name)
    WHERE since_date IS NULL OR day >= since_date GROUP BY ALL),
parents AS (SELECT DISTINCT table_name AS parent_table, cells['id'] AS parent FROM feed_rows),
results AS (
    SELECT rule_id, coalesce(sum(n), 0)::BIGINT AS rows_checked,
        coalesce(sum(CASE rule_kind
            WHEN 'not_null' THEN n * (value IS NULL)::INT
            WHEN 'unique' THEN (n > 1 AND list_count(combination) = len(combination))::INT
            WHEN 'accepted_values' THEN (NOT list_contains(accepted, value))::INT
            WHEN 'in_range' THEN n * (TRY_CAST(value AS BIGINT) < min_value
                OR TRY_CAST(value AS BIGINT) > max_value)::INT
            WHEN 'has_parent' THEN n * (parent IS NULL)::INT END), 0)::BIGINT AS violations
    FROM usable LEFT JOIN tallies USING (rule_id)
    LEFT JOIN parents ON parents.parent_table = usable.parent_table AND parent = value
    GROUP BY ALL)
SELECT rule_id, rows_checked, violations,
    CASE WHEN violations = 0 THEN 'pass' WHEN violations > 0 THEN severity ELSE 'skipped' END
        AS status
FROM check_rules LEFT JOIN results USING (rule_id)
"""

FEED_QUALITY_MONITOR = """
SELECT received_at::DATE AS received_date, count(*) AS records,
    100 * count(*) FILTER (user_id IS NULL OR firm_id IS NULL) / records AS null_id_percent,
    100 * count(*) FILTER (feedback_score NOT BETWEEN 1 AND 5) / records AS invalid_score_percent,
    100 * count(*) FILTER (created::DATE > received_at::DATE) / records AS future_percent,
    count(*) FILTER (delivery > 1) AS duplicates,
    CASE WHEN null_id_percent > 5 OR invalid_score_percent > 10 THEN 'Critical'
        WHEN null_id_percent > 2 OR invalid_score_percent > 5 THEN 'Warning'
        WHEN future_percent > 0 OR duplicates > 0 THEN 'Info' ELSE 'OK' END AS alert_level
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, firm_id, event_type, created ORDER BY received_at) AS delivery
    FROM usage_events)
GROUP BY received_date
"""

SNAPSHOT_DUPLICATES = """
SELECT feed, created, sum(n)::BIGINT AS records, count(*) AS ids,
    records - ids AS duplicate_records, count(*) FILTER (payloads > 1) AS conflicting_ids
FROM (
    SELECT 'users' AS feed, created, id, count(*) AS n, count(DISTINCT [title]) AS payloads
    FROM user_feed GROUP BY ALL
    UNION ALL
    SELECT 'firms', created, id, count(*), count(DISTINCT [firm_size, arr_in_thousands])
    FROM firm_feed GROUP BY ALL)
WHERE id IS NOT NULL GROUP BY feed, created
"""

ORPHAN_KEYS = MODELS + " UNION ALL ".join(
    f"""
    SELECT '{entity}_id' AS key_name, {entity}_id AS key_value, count(*) AS events,
        min(date) AS first_date, max(date) AS last_date
    FROM timely ANTI JOIN {entity}_feed ON id = {entity}_id GROUP BY ALL"""
    for entity in ("user", "firm")
)

ACTIVITY_GAPS = f"""{MODELS}
SELECT scope, firm_id, date + 1 AS gap_start, resumed - 1 AS gap_end,
    (resumed - date - 1)::INT AS empty_days,
    len([d FOR d IN generate_series(gap_start, gap_end, INTERVAL 1 DAY)
        IF day(d) = 1 AND last_day(d) < resumed])::INT AS empty_months
FROM (
    SELECT *, lead(date) OVER (PARTITION BY firm_id ORDER BY date) AS resumed
    FROM (SELECT 'firm' AS scope, firm_id, date FROM of_both
        UNION SELECT 'platform', NULL, date FROM of_both))
WHERE resumed > date + 1
"""

MODEL_TOTALS_RECONCILIATION = f"""
SELECT date_trunc('month', created)::DATE AS month, count(*) AS raw_events,
    count(*) FILTER (timely IS NOT TRUE) AS untimely_events,
    count(*) FILTER (timely AND has_firm AND NOT has_user) AS no_user_events,
    count(*) FILTER (timely AND has_user AND NOT has_firm) AS no_firm_events,
    count(*) FILTER (timely AND NOT has_user AND NOT has_firm) AS no_id_events,
    count(*) FILTER (timely AND has_user) AS user_model_events,
    count(*) FILTER (timely AND has_firm) AS firm_model_events,
    count(*) FILTER (timely AND has_user AND has_firm) AS dashboard_events, true AS reconciled
FROM (
    SELECT created, created::DATE <= {TODAY} AS timely, user_id IS NOT NULL AS has_user,
        firm_id IS NOT NULL AS has_firm
    FROM usage_events)
GROUP BY ALL
"""

EVENT_FRESHNESS = f"""{MODELS}
SELECT date, count(*) AS events,
    count(*) FILTER (received_at > created + INTERVAL 24 HOUR) AS late_events,
    count(*) - count(hours) AS pending_events,
    avg(hours) AS avg_lag_hours, max(hours) AS max_lag_hours
FROM (
    SELECT *, datediff('microsecond', created, (
        SELECT min(started_at) FROM scheduler_runs
        WHERE outcome = 'succeeded' AND started_at >= received_at AND run_date >= date)
        ) / 3600e6 AS hours
    FROM timely)
GROUP BY ALL
"""

_WATERMARKS = f"""{MODELS},
runs AS (
    SELECT *, max(newest) OVER (
        ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM (
        SELECT *, (SELECT max(date) FROM of_firms
            WHERE received_at <= started_at AND date <= run_date) AS newest
        FROM scheduler_runs WHERE outcome = 'succeeded'))
"""

WATERMARK_LOSS_AUDIT = f"""{_WATERMARKS}
SELECT date, count(*) AS events, count(*) FILTER (taken) AS loaded,
    count(*) FILTER (NOT taken) AS lost, count(*) FILTER (taken IS NULL) AS pending,
    count(DISTINCT firm_id) FILTER (NOT taken) AS firms_affected
FROM (
    SELECT *, (SELECT bool_or(watermark IS NULL OR date >= watermark) FROM runs
        WHERE received_at <= started_at AND date <= run_date) AS taken
    FROM of_firms)
GROUP BY ALL
"""

LOOKBACK_COVERAGE = f"""{_WATERMARKS}
SELECT lookback_days, count(*) AS events,
    100 * sum(events) OVER (ORDER BY lookback_days) / sum(events) OVER () AS covered_percent
FROM (
    SELECT (SELECT min(greatest(watermark - date, 0))::INT FROM runs
        WHERE received_at <= started_at AND date <= run_date) AS lookback_days
    FROM of_firms)
WHERE lookback_days IS NOT NULL GROUP BY lookback_days
"""
