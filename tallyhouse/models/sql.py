"""DuckDB SQL reference implementations of the models, used in tests to validate the Spark jobs.

The SQL is written for clarity, not for scale: it works on individual events, with exact distinct
counts and as-of joins. The `sql` modules of the other packages build on `MODELS`.
"""

import operator
from datetime import date

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions import labels
from tallyhouse.models import dashboard, firm_usage, user_engagement

TODAY = f"DATE '{RUN_DATE}'"
THIS_MONTH = f"DATE '{RUN_DATE.replace(day=1)}'"


def label(scale: labels.LabelScale, *metrics: str) -> str:
    op = ">=" if scale.meets is operator.ge else "<="
    branches = (
        f"WHEN {' AND '.join(f'{m} {op} {b}' for m, b in zip(metrics, bounds))} THEN '{name}'"
        for name, bounds in scale.bounds.items()
    )
    return f"CASE {' '.join(branches)} ELSE '{scale.otherwise}' END"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio, truncated to three places and then rounded exactly as a DECIMAL."""
    thousandths = f"(({numerator})::HUGEINT * 1000 // ({denominator}))"
    return f"if({denominator} > 0, round({thousandths}::DECIMAL(30, 0) * 0.001, 2)::DOUBLE, NULL)"


def percentage(part: str, total: str) -> str:
    return f"coalesce({ratio(f'100 * ({part})', total)}, 0)"


def month_range(start: str, end: str = THIS_MONTH) -> str:
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 MONTH))::DATE"


USAGE_AGGREGATES = """
    count(*) AS total_queries,
    sum(num_docs)::BIGINT AS total_documents_processed,
    avg(rating) AS avg_feedback_score,
    count(*) FILTER (event_type = 'ASSISTANT') AS assistant_queries,
    count(*) FILTER (event_type = 'VAULT') AS vault_queries,
    count(*) FILTER (event_type = 'WORKFLOW') AS workflow_queries"""

DAILY_AGGREGATES = """
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT firm_id) AS unique_firms,
    count(*) FILTER (event_type = 'ASSISTANT') AS assistant_events,
    count(*) FILTER (event_type = 'VAULT') AS vault_events,
    count(*) FILTER (event_type = 'WORKFLOW') AS workflow_events,
    sum(num_docs)::BIGINT AS total_documents,
    avg(rating) AS overall_avg_feedback"""

ACTIVITY_AGGREGATES = "count(DISTINCT date) AS active_days, count(DISTINCT event_type) AS unique_event_types"

SCORE_EXPRESSIONS = f"""
    20 * len([t FOR t IN [2, 5, 10, 15, 20] IF t <= active_days])::INT AS active_days_weight,
    20 * len([t FOR t IN [5, 10, 25, 50, 100] IF t <= total_documents_processed])::INT
        AS document_volume_weight,
    coalesce([40, 70, 100][unique_event_types], 0) AS feature_breadth_weight,
    (4 * active_days_weight + 3 * (document_volume_weight + feature_breadth_weight)) / 10
        AS power_user_score,
    {label(labels.POWER_TIER, "power_user_score")} AS power_user_tier"""

_QUERY_COUNTS = "[assistant_queries, vault_queries, workflow_queries]"

USAGE_PATTERN = f"""
    CASE len([n FOR n IN {_QUERY_COUNTS} IF n = list_max({_QUERY_COUNTS})])
        WHEN 1 THEN {list(labels.FOCUS_LABELS)}[list_position({_QUERY_COUNTS}, list_max({_QUERY_COUNTS}))]
        WHEN 2 THEN 'Mixed Usage'
        WHEN 3 THEN 'Balanced Usage'
    END"""

USER_LABELS = f"""
    {label(labels.ENGAGEMENT_LEVEL, "total_queries", "active_days")} AS engagement_level,
    {USAGE_PATTERN} AS usage_pattern,
    {label(labels.QUALITY_LEVEL, "avg_feedback_score")} AS quality_level"""

HEALTH_LABEL = label(
    labels.FIRM_HEALTH, "avg_feedback_score", "total_queries / nullif(active_users, 0)"
)


def _build_dimension_sql(
    entity: str, feed: str, attributes: str, tiebreaker: str, run_date: date
) -> str:
    return f"""
    SELECT id AS {entity}_id, {attributes}, created AS {entity}_created_date,
        created AS effective_start_date,
        coalesce(lead(created) OVER history - 1, DATE '9999-12-31') AS effective_end_date,
        lead(created) OVER history IS NULL AS is_current,
        id || '_' || row_number() OVER history AS {entity}_dim_key
    FROM (
        SELECT DISTINCT ON (id, created) * FROM {feed}
        WHERE id IS NOT NULL AND created <= DATE '{run_date}'
        ORDER BY id, created, {tiebreaker})
    WINDOW history AS (PARTITION BY id ORDER BY created)"""


def models(
    run_date: date = RUN_DATE,
    events: str = "usage_events",
    users: str = "user_feed",
    firms: str = "firm_feed",
) -> str:
    """Return a WITH clause defining the cleaned events and all models over the given relations."""
    firm_tiebreaker = "firm_size DESC NULLS LAST, arr_in_thousands DESC NULLS LAST"
    share_exprs = ", ".join(
        f"{percentage(count_col, 'total_events')} AS {share_col}"
        for count_col, share_col in dashboard.EVENT_SHARE_COLUMNS.items()
    )
    return f"""
WITH RECURSIVE timely AS (
    SELECT *, created::DATE AS date, date_trunc('month', created)::DATE AS month,
        if(feedback_score BETWEEN 1 AND 5, feedback_score, NULL) AS rating
    FROM {events} WHERE created::DATE <= DATE '{run_date}'),
of_users AS (FROM timely WHERE user_id IS NOT NULL),
of_firms AS (FROM timely WHERE firm_id IS NOT NULL),
of_both AS (FROM of_users WHERE firm_id IS NOT NULL),
dim_user AS ({_build_dimension_sql("user", users, "title AS user_role", "title DESC NULLS LAST", run_date)}),
dim_firm AS ({_build_dimension_sql("firm", firms, "firm_size, arr_in_thousands", firm_tiebreaker, run_date)}),
signups AS (SELECT user_id, min(effective_start_date) AS signup FROM dim_user GROUP BY ALL),
with_role AS (
    SELECT e.*, d.user_role, d.user_created_date FROM of_users e
    ASOF LEFT JOIN dim_user d ON e.user_id = d.user_id AND e.date >= d.effective_start_date),
user_months AS (
    SELECT *, {SCORE_EXPRESSIONS}, {USER_LABELS}
    FROM (SELECT user_id, month, {USAGE_AGGREGATES}, {ACTIVITY_AGGREGATES} FROM of_users GROUP BY ALL)),
user_engagement AS (
    SELECT {", ".join(user_engagement.COLUMNS)} FROM (
        SELECT *, {SCORE_EXPRESSIONS}, {USER_LABELS},
            datediff('month', user_created_date, month)::INT AS months_since_creation,
            {label(labels.TENURE_BAND, "months_since_creation")} AS tenure_band,
            {ratio("total_documents_processed", "total_queries")} AS avg_documents_per_query
        FROM (
            SELECT user_id, firm_id, month, user_role, user_created_date, {USAGE_AGGREGATES}, {ACTIVITY_AGGREGATES},
                min(date) AS first_activity_date, max(date) AS last_activity_date
            FROM with_role GROUP BY ALL))),
firm_days AS (
    SELECT *, {HEALTH_LABEL} AS firm_health_status, {USAGE_PATTERN} AS firm_usage_pattern
    FROM (
        SELECT firm_id, date, {USAGE_AGGREGATES}, count(DISTINCT user_id) AS active_users,
            avg(num_docs) AS avg_documents_per_query
        FROM of_firms GROUP BY ALL)),
firm_usage AS (
    SELECT {", ".join(firm_usage.COLUMNS)} FROM (
        SELECT f.*, firm_size, arr_in_thousands, firm_created_date, active_users AS unique_users,
            (date - firm_created_date)::INT AS days_since_firm_creation,
            {label(labels.FIRM_MATURITY, "days_since_firm_creation")} AS firm_maturity_stage,
            {label(labels.FIRM_SIZE, "firm_size")} AS firm_size_category,
            {label(labels.ARR_TIER, "arr_in_thousands")} AS arr_tier,
            {percentage("active_users", "firm_size")} AS daily_adoption_rate,
            {label(labels.ADOPTION_LEVEL, "active_users / nullif(firm_size, 0)")} AS adoption_level
        FROM firm_days f
        ASOF LEFT JOIN dim_firm d ON f.firm_id = d.firm_id AND f.date >= d.effective_start_date)),
firm_rollup AS (
    SELECT date, count(*) AS active_firms, sum(total_queries)::BIGINT AS total_firm_queries,
        sum(total_documents_processed)::BIGINT AS total_firm_documents,
        avg(avg_feedback_score) AS avg_firm_feedback,
        avg(daily_adoption_rate) AS avg_firm_adoption_rate
    FROM firm_usage GROUP BY ALL),
user_cohorts AS (
    SELECT date,
        count(*) FILTER (score >= 80) AS power_users,
        count(*) FILTER (score BETWEEN 60 AND 79) AS high_value_users,
        count(*) FILTER (score BETWEEN 40 AND 59) AS medium_value_users,
        count(*) FILTER (score BETWEEN 20 AND 39) AS low_value_users,
        count(*) FILTER (score < 20) AS inactive_users,
        count(*) FILTER (age = 0) AS new_users_cohort,
        count(*) FILTER (age > 0) AS returning_users_cohort,
        count(*) FILTER (age > 0 AND score >= 80) AS power_user_retention,
        count(*) FILTER (age > 0 AND queries >= 10 AND days >= 8) AS user_progression,
        avg(score) AS avg_power_score, avg(queries) AS avg_queries_per_user,
        avg(days) AS avg_active_days_per_user, avg(feedback) AS avg_user_feedback
    FROM (
        SELECT DISTINCT ON (date, user_id) date, power_user_score AS score,
            months_since_creation AS age, total_queries AS queries, active_days AS days,
            avg_feedback_score AS feedback
        FROM (SELECT DISTINCT user_id, month, date FROM of_both)
        JOIN user_engagement u USING (user_id, month)
        ORDER BY date, user_id, score DESC, queries DESC, u.firm_id NULLS LAST,
            user_created_date DESC NULLS LAST)
    GROUP BY ALL),
platform_dashboard AS (
    SELECT {", ".join(dashboard.COLUMNS)} FROM (
        SELECT *, {share_exprs},
            {ratio("total_events", "unique_users")} AS events_per_user,
            {ratio("total_documents", "unique_users")} AS documents_per_user,
            {ratio("total_documents", "total_events")} AS avg_documents_per_event,
            {percentage("power_users", "unique_users")} AS power_users_rate,
            {percentage("power_users + high_value_users", "unique_users")}
                AS high_value_users_rate,
            {label(labels.USAGE_VOLUME, "total_events")} AS usage_volume_category
        FROM (
            SELECT date, {DAILY_AGGREGATES},
                count(*) FILTER (rating IN (4, 5)) AS high_satisfaction_events,
                count(*) FILTER (rating IN (1, 2)) AS low_satisfaction_events
            FROM of_both GROUP BY ALL)
        LEFT JOIN user_cohorts USING (date) LEFT JOIN firm_rollup USING (date)))
"""


MODELS = models()
