"""DuckDB reference queries that the tests use to verify the report jobs' output."""

from tallyhouse.defaults import FIRST_TESTED_DATE
from tallyhouse.functions import labels
from tallyhouse.models.sql import (
    MODELS,
    ACTIVITY_AGGREGATES,
    SCORE_EXPRESSIONS,
    THIS_MONTH,
    TODAY,
    USAGE_AGGREGATES,
    label,
    month_range,
    percentage,
    ratio,
)


def _calendar_sql(events_table: str) -> str:
    return f"(SELECT {month_range('min(month)')} AS month FROM {events_table})"


def _growth_percent_sql(column: str) -> str:
    previous = f"lag({column}) OVER in_order"
    return ratio(f"100 * ({column} - {previous})", previous)


def _out_of_bounds_sql(*rates: str) -> str:
    predicate = " OR ".join(f"{rate} NOT BETWEEN -100 AND 1000" for rate in rates)
    return f"month >= '{FIRST_TESTED_DATE}' AND ({predicate}) IS TRUE"


EVENTS_POINT_IN_TIME = f"""{MODELS}
SELECT e.user_id, e.firm_id, event_type, created, user_role,
    u.effective_start_date AS user_version_start, firm_size, arr_in_thousands,
    f.effective_start_date AS firm_version_start
FROM timely e
ASOF LEFT JOIN dim_user u ON e.user_id = u.user_id AND e.date >= u.effective_start_date
ASOF LEFT JOIN dim_firm f ON e.firm_id = f.firm_id AND e.date >= f.effective_start_date
"""

POWER_USER_SCORES = f"""{MODELS}
SELECT user_id, month, total_queries, active_days, unique_event_types, total_documents_processed,
    active_days_weight, document_volume_weight, feature_breadth_weight, power_user_score,
    power_user_tier
FROM user_months
"""

USER_MONTH_LABELS = f"""{MODELS}
SELECT user_id, month, engagement_level, usage_pattern, avg_feedback_score, quality_level
FROM user_months
"""

MONTH_TO_DATE_SCORES = f"""{MODELS}
SELECT user_id, day AS date, total_queries, active_days, total_documents_processed,
    power_user_score, power_user_tier
FROM (SELECT *, {SCORE_EXPRESSIONS} FROM (
    SELECT user_id, day, {USAGE_AGGREGATES}, {ACTIVITY_AGGREGATES}
    FROM (SELECT DISTINCT user_id, month, date AS day FROM of_users)
    JOIN of_users USING (user_id, month) WHERE date <= day GROUP BY ALL))
"""

TOP_DECILE_USERS = f"""{MODELS}
SELECT month, user_id, power_user_score, rank() OVER by_score AS score_rank FROM user_months
WINDOW by_score AS (PARTITION BY month ORDER BY power_user_score DESC)
QUALIFY percent_rank() OVER by_score <= 0.1
"""

POWER_USER_TREND = f"""{MODELS}
SELECT *, if(growth_percent IS NULL, NULL, {label(labels.GROWTH_TREND, "growth_percent")})
    AS trend_label
FROM (
    SELECT *, {percentage("power_users", "active_users")} AS power_user_rate,
        {_growth_percent_sql("power_users")} AS growth_percent
    FROM (
        SELECT month, count(user_id) AS active_users,
            count(*) FILTER (power_user_score >= 80) AS power_users
        FROM {_calendar_sql("of_users")} LEFT JOIN user_months USING (month) GROUP BY ALL)
    WINDOW in_order AS (ORDER BY month))
"""

TIER_CONTRIBUTION = f"""{MODELS}
SELECT *, 100 * users / sum(users) OVER whole AS user_percent,
    100 * total_queries / sum(total_queries) OVER whole AS query_percent,
    if(sum(total_documents) OVER whole > 0,
        100 * total_documents / sum(total_documents) OVER whole, NULL) AS document_percent
FROM (
    SELECT month, power_user_tier, count(*) AS users, sum(total_queries)::BIGINT AS total_queries,
        coalesce(sum(total_documents_processed), 0)::BIGINT AS total_documents
    FROM user_months GROUP BY ALL)
WINDOW whole AS (PARTITION BY month)
"""

POWER_USER_CANDIDATES = f"""{MODELS}
SELECT user_id, month, power_user_score,
    ([2, 5, 10, 15, 20][active_days_weight // 20 + ceil(missing / 8)::INT] - active_days)::INT
        AS days_needed,
    [5, 10, 25, 50, 100][document_volume_weight // 20 + ceil(missing / 6)::INT]
        - coalesce(total_documents_processed, 0) AS documents_needed,
    3 * (100 - feature_breadth_weight) >= 10 * missing AS breadth_suffices
FROM (SELECT *, 80 - power_user_score AS missing FROM user_months) WHERE missing BETWEEN 1 AND 20
"""

POWER_USER_FEATURES = f"""{MODELS}
SELECT *, power_events / nullif(sum(power_events) OVER (), 0)
    / (nullif(other_events, 0) / sum(other_events) OVER ()) AS lift
FROM (
    SELECT event_type, count(*) FILTER (power_user_score >= 80) AS power_events,
        count(*) FILTER (power_user_score < 80) AS other_events,
        avg(rating) FILTER (power_user_score >= 80) AS power_avg_feedback,
        avg(rating) FILTER (power_user_score < 80) AS other_avg_feedback
    FROM of_users JOIN user_months USING (user_id, month) GROUP BY ALL)
"""

ONBOARDING_CONVERSION = f"""{MODELS}
SELECT date_trunc('month', signup)::DATE AS signup_month, features_tried, count(*) AS users,
    count(converted) AS converted_users,
    avg(datediff('month', signup, converted)) AS avg_months_to_convert
FROM (
    SELECT signup,
        (SELECT count(DISTINCT event_type)::INT FROM of_users e
            WHERE e.user_id = s.user_id AND date BETWEEN signup AND signup + 13
                AND event_type IN ('ASSISTANT', 'VAULT', 'WORKFLOW')) AS features_tried,
        (SELECT min(month) FROM user_months m
            WHERE m.user_id = s.user_id AND last_day(month) >= signup AND power_user_score >= 80)
            AS converted
    FROM signups s WHERE signup >= (SELECT min(date) FROM of_users))
GROUP BY ALL
"""

_CONSECUTIVE_MONTHS = f"""{MODELS},
pairs AS (
    SELECT user_id, month, previous_score, previous_tier, power_user_score, power_user_tier
    FROM user_months FULL JOIN (
        SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month,
            power_user_score AS previous_score, power_user_tier AS previous_tier
        FROM user_months) USING (user_id, month)
    WHERE month <= {THIS_MONTH})
"""

POWER_USER_RETENTION = f"""{_CONSECUTIVE_MONTHS}
SELECT month, count(*) AS previous_power_users,
    count(*) FILTER (power_user_score >= 80) AS retained,
    count(*) FILTER (power_user_score < 80) AS downgraded,
    count(*) FILTER (power_user_score IS NULL) AS absent,
    100 * retained / previous_power_users AS retention_percent
FROM pairs WHERE previous_score >= 80 GROUP BY month
"""

TIER_TRANSITIONS = f"""{_CONSECUTIVE_MONTHS}
SELECT month, coalesce(previous_tier, 'Absent') AS from_tier,
    coalesce(power_user_tier, 'Absent') AS to_tier, count(*) AS users,
    avg(coalesce(power_user_score, 0) - coalesce(previous_score, 0)) AS avg_score_change
FROM pairs WHERE month > (SELECT min(month) FROM of_users) GROUP BY ALL
"""

USERS_AT_RISK = f"""{_CONSECUTIVE_MONTHS}
SELECT user_id, month, previous_score, power_user_score, power_user_tier,
    if(power_user_tier = previous_tier, 'near_drop', 'dropped') AS risk
FROM pairs
WHERE power_user_score < previous_score
    AND previous_tier <> {label(labels.POWER_TIER, "power_user_score - 8")}
"""

USER_LIFECYCLE_COUNTS = f"""{_CONSECUTIVE_MONTHS}
SELECT month, count(power_user_score) AS active_users,
    count(*) FILTER (month = debut) AS new_users,
    count(power_user_score + previous_score) AS retained_users,
    active_users - new_users - retained_users AS reactivated_users,
    count(previous_score) - retained_users AS lapsed_users
FROM {_calendar_sql("of_users")}
LEFT JOIN (SELECT *, min(month) OVER (PARTITION BY user_id) AS debut FROM pairs) USING (month)
GROUP BY month
"""

USER_ENGAGEMENT_KPIS = f"""{MODELS}
SELECT month, count(*) AS active_users, avg(active_days) AS avg_active_days,
    avg(total_queries) AS avg_queries,
    100 * avg((sign(assistant_queries) + sign(vault_queries) + sign(workflow_queries) > 1)::INT)
        AS feature_adoption_rate,
    count(*) FILTER (engagement_level LIKE 'High %') AS high_frequency_users,
    count(*) FILTER (engagement_level LIKE 'Mid %') AS mid_frequency_users,
    count(*) FILTER (engagement_level LIKE 'Low %') AS low_frequency_users,
    count(*) FILTER (engagement_level LIKE 'Occasional %') AS occasional_users
FROM user_months GROUP BY ALL
"""

TENURE_BAND_ANALYSIS = f"""{MODELS}
SELECT month, {label(labels.TENURE_BAND, "datediff('month', signup, month)")} AS tenure_band,
    count(*) AS users, count(*) FILTER (power_user_score >= 80) AS power_users,
    avg(power_user_score) AS avg_power_score, avg(total_queries) AS avg_queries
FROM user_months LEFT JOIN signups USING (user_id) GROUP BY ALL
"""

COHORT_RETENTION = f"""{MODELS}
SELECT date_trunc('month', signup)::DATE AS cohort_month, month,
    datediff('month', signup, month)::INT AS months_since_signup, count(*) AS cohort_size,
    count(total_queries) AS active_users, 100 * count(total_queries) / count(*) AS retention_percent
FROM signups JOIN {_calendar_sql("of_users")} ON last_day(month) >= signup
LEFT JOIN user_months USING (user_id, month) GROUP BY ALL
"""

INACTIVE_USERS = f"""{MODELS}
SELECT user_id, user_role, count(created) AS lifetime_queries, max(date) AS last_active_date,
    ({TODAY} - max(date))::INT AS days_idle,
    first(firm_id ORDER BY created DESC, firm_id NULLS LAST) AS last_firm_id
FROM dim_user LEFT JOIN of_users USING (user_id) WHERE is_current
GROUP BY ALL HAVING count(*) FILTER (month = {THIS_MONTH}) = 0
"""

DAILY_USER_COHORTS = f"{MODELS} FROM user_cohorts"

_ROLE_CHANGES = f"""{MODELS},
starts AS (
    SELECT user_id, effective_start_date AS start_date, user_role,
        lag(user_role) OVER history AS former_role, row_number() OVER history = 1 AS is_first
    FROM dim_user WINDOW history AS (PARTITION BY user_id ORDER BY effective_start_date)
    QUALIFY is_first OR user_role IS DISTINCT FROM former_role)
"""

USER_ROLE_SPELLS = f"""{_ROLE_CHANGES}
SELECT user_id, user_role, start_date, end_date,
    (SELECT count(*) FROM dim_user d
        WHERE d.user_id = s.user_id AND effective_start_date BETWEEN start_date AND end_date)
        AS snapshots,
    end_date > {TODAY} AS is_current
FROM (
    SELECT *, lead(start_date - 1, 1, DATE '9999-12-31')
        OVER (PARTITION BY user_id ORDER BY start_date) AS end_date
    FROM starts) s
"""

ROLE_TRANSITIONS = f"""{_ROLE_CHANGES}
SELECT former_role AS from_role, user_role AS to_role,
    count(DISTINCT (user_id, start_date)) AS changes, count(DISTINCT user_id) AS users,
    count(*) FILTER (start_date - date BETWEEN 1 AND 30) AS events_before,
    count(*) FILTER (date - start_date BETWEEN 0 AND 29) AS events_after
FROM starts LEFT JOIN of_users USING (user_id) WHERE NOT is_first GROUP BY ALL
"""

ROLE_ENGAGEMENT = f"""{MODELS}
SELECT month, user_role, users, total_queries, assistant_queries, vault_queries, workflow_queries,
    avg_feedback_score
FROM (SELECT month, user_role, count(DISTINCT user_id) AS users, {USAGE_AGGREGATES}
    FROM with_role GROUP BY ALL)
"""

DAILY_FIRM_ROLLUP = f"{MODELS} FROM firm_rollup"

FIRM_HEALTH_ADOPTION_MIX = f"""{MODELS}
SELECT date, firm_health_status, adoption_level, count(*) AS firms FROM firm_usage GROUP BY ALL
"""

FIRM_SEGMENT_USAGE = f"""{MODELS}
SELECT month, firm_size_category, arr_tier, firm_maturity_stage, count(DISTINCT firm_id) AS firms,
    count(DISTINCT (firm_id, date)) AS firm_days, count(*) AS total_queries
FROM of_firms JOIN firm_usage USING (firm_id, date) GROUP BY ALL
"""

FIRM_CRITICAL_SPELLS = f"""{MODELS}
SELECT firm_id, min(date) AS start_date, max(date) AS end_date, count(*) AS critical_days,
    count(*) - count(avg_feedback_score) AS unrated_days,
    sum(total_queries)::BIGINT AS total_queries, bool_or(date = last_date) AS is_open
FROM (
    SELECT *, max(date) OVER (PARTITION BY firm_id) AS last_date,
        count(*) FILTER (avg_feedback_score >= 3) OVER (PARTITION BY firm_id ORDER BY date)
            AS sound_days
    FROM firm_days)
WHERE coalesce(avg_feedback_score, 0) < 3 GROUP BY firm_id, sound_days
"""

FIRM_TOP_USERS = f"""{MODELS}
SELECT firm_id, month,
    (row_number() OVER (whole ORDER BY total_queries DESC, active_days DESC, user_id))::INT
        AS user_rank,
    user_id, total_queries, active_days,
    100 * total_queries / sum(total_queries) OVER whole AS query_percent
FROM (SELECT firm_id, month, user_id, {USAGE_AGGREGATES}, {ACTIVITY_AGGREGATES} FROM of_both GROUP BY ALL)
WINDOW whole AS (PARTITION BY firm_id, month) QUALIFY user_rank <= 3
"""

FIRM_SEAT_UTILIZATION = f"""{MODELS}
SELECT m.*, firm_size, arr_in_thousands,
    if(firm_size > 0, 100 * active_users / firm_size, NULL) AS utilization_percent,
    if(firm_size > 0, firm_size - active_users, NULL) AS unused_seats,
    greatest(arr_in_thousands, 0) / nullif(active_users, 0) AS arr_per_active_user
FROM (
    SELECT firm_id, month, count(DISTINCT user_id) AS active_users FROM (
        SELECT firm_id, month, user_id FROM of_both
        UNION ALL SELECT firm_id, unnest(generate_series(
            date_trunc('month', effective_start_date), {THIS_MONTH}, INTERVAL 1 MONTH))::DATE, NULL
        FROM dim_firm)
    GROUP BY ALL) m
ASOF LEFT JOIN dim_firm d ON m.firm_id = d.firm_id AND last_day(month) >= effective_start_date
"""

FIRM_ARR_MOVEMENTS = f"""{MODELS}
SELECT month, count(*) FILTER (arr > 0) AS paying_firms, sum(arr)::BIGINT AS total_arr,
    sum(if(was = 0, arr, 0))::BIGINT AS new_arr,
    sum(if(was > 0 AND arr > was, arr - was, 0))::BIGINT AS expansion_arr,
    sum(if(arr > 0 AND was > arr, was - arr, 0))::BIGINT AS contraction_arr,
    sum(if(arr = 0, was, 0))::BIGINT AS lost_arr
FROM (
    SELECT month, greatest(arr_in_thousands, 0) AS arr,
        lag(arr, 1, 0) OVER (PARTITION BY firm_id ORDER BY month) AS was
    FROM (SELECT {month_range("date_trunc('month', min(effective_start_date))")} AS month
        FROM dim_firm)
    JOIN dim_firm ON last_day(month) BETWEEN effective_start_date AND effective_end_date)
GROUP BY ALL
"""

ARR_BY_FIRM_HEALTH = f"""{MODELS}
SELECT coalesce(health, 'No Usage') AS firm_health_status, count(*) AS firms,
    sum(greatest(arr_in_thousands, 0))::BIGINT AS total_arr
FROM dim_firm LEFT JOIN (
    SELECT firm_id, arg_max(firm_health_status, date) AS health FROM firm_days
    GROUP BY ALL HAVING max(date) >= {THIS_MONTH}) USING (firm_id)
WHERE is_current GROUP BY ALL
"""

USER_LIFETIME_VALUE = f"""{MODELS}
SELECT user_id, count(DISTINCT month) AS active_months,
    count(DISTINCT month) FILTER (power_user_score >= 80) AS power_months,
    sum(earned) AS value_in_thousands,
    sum(if(power_user_score >= 80, earned, 0)) AS power_value_in_thousands
FROM (
    SELECT user_id, month,
        greatest(arr_in_thousands, 0) / 12 / count(*) OVER (PARTITION BY e.firm_id, month) AS earned
    FROM of_users e LEFT JOIN dim_firm d ON e.firm_id = d.firm_id
        AND last_day(month) BETWEEN effective_start_date AND effective_end_date)
JOIN user_months USING (user_id, month) GROUP BY ALL
"""

PLATFORM_MONTHLY_GROWTH = f"""{MODELS}
SELECT *, {_out_of_bounds_sql("user_growth_rate_percent", "firm_growth_rate_percent")} AS out_of_bounds
FROM (
    SELECT *, {_growth_percent_sql("unique_users")} AS user_growth_rate_percent,
        {_growth_percent_sql("unique_firms")} AS firm_growth_rate_percent,
        {_growth_percent_sql("total_events")} AS event_growth_rate_percent
    FROM (
        SELECT month, last_day(month) AS month_end, month::TEXT AS month_text,
            count(DISTINCT user_id) AS unique_users, count(DISTINCT firm_id) AS unique_firms,
            count(created) AS total_events
        FROM {_calendar_sql("of_both")} LEFT JOIN of_both USING (month) GROUP BY ALL)
    WINDOW in_order AS (ORDER BY month))
"""

GROWTH_BOUNDS_CHECK = f"""{MODELS}
SELECT *, {_out_of_bounds_sql("user_growth_percent", "query_growth_percent")} AS out_of_bounds
FROM (
    SELECT *, {_growth_percent_sql("active_users")} AS user_growth_percent,
        {_growth_percent_sql("total_queries")} AS query_growth_percent
    FROM (
        SELECT firm_id, month, count(DISTINCT user_id) AS active_users,
            count(created) AS total_queries
        FROM (SELECT firm_id, {month_range("min(month)")} AS month FROM of_firms GROUP BY firm_id)
        LEFT JOIN of_firms USING (firm_id, month) GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY firm_id ORDER BY month))
"""

ROLLING_ACTIVE_USERS = f"""{MODELS}
SELECT day AS date, count(DISTINCT user_id) FILTER (day = e.date) AS users_1d,
    count(DISTINCT user_id) FILTER (day - e.date < 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(DISTINCT firm_id) FILTER (day = e.date) AS firms_1d, count(DISTINCT firm_id) AS firms_30d,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(date), {TODAY}, INTERVAL 1 DAY))::DATE AS day FROM of_both)
LEFT JOIN (SELECT DISTINCT user_id, firm_id, date FROM of_both) e ON e.date BETWEEN day - 29 AND day
GROUP BY day
"""

FIRM_SUCCESSOR_CHAINS = f"""{MODELS},
firms AS (SELECT firm_id, max(created) AS ended, count(*) AS queries FROM of_both GROUP BY ALL),
members AS (SELECT user_id, firm_id, min(created) AS joined FROM of_both GROUP BY ALL),
votes AS (
    SELECT m.firm_id, m.user_id, first(later.firm_id ORDER BY later.joined, later.firm_id) AS choice
    FROM members m JOIN firms USING (firm_id)
    JOIN members later ON later.user_id = m.user_id AND later.joined > ended GROUP BY ALL),
successors AS (
    SELECT firm_id, first(choice ORDER BY n DESC, choice) AS successor_id
    FROM (SELECT firm_id, choice, count(*) AS n FROM votes GROUP BY ALL) WHERE n > 1 GROUP BY ALL),
walk AS (
    SELECT firm_id, firm_id AS reached, 0 AS hops FROM firms
    UNION ALL
    SELECT walk.firm_id, successor_id, hops + 1 FROM walk JOIN successors s ON s.firm_id = reached)
SELECT firm_id, successor_id, final_firm_id, hops,
    (sum(queries) OVER (PARTITION BY final_firm_id))::BIGINT AS combined_queries
FROM (SELECT firm_id, arg_max(reached, hops) AS final_firm_id, max(hops) AS hops
    FROM walk GROUP BY ALL)
JOIN firms USING (firm_id) LEFT JOIN successors USING (firm_id)
"""

LINKED_FIRM_GROUPS = f"""{MODELS},
members AS (SELECT DISTINCT user_id, firm_id FROM of_both),
links AS (
    SELECT DISTINCT a.firm_id, b.firm_id AS other FROM members a JOIN members b USING (user_id)),
reach AS (
    FROM links UNION SELECT r.firm_id, l.other FROM reach r JOIN links l ON l.firm_id = r.other),
grouped AS (SELECT firm_id, min(other) AS group_id FROM reach GROUP BY ALL)
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT firm_id) AS group_firms, count(DISTINCT user_id) AS group_users,
        count(*) AS group_queries
    FROM of_both JOIN grouped USING (firm_id) GROUP BY ALL) USING (group_id)
"""

# Exact counts and full distributions used to check the accuracy of the approximate jobs.

EXACT_ACTIVE_COUNTS = MODELS + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {start} AS period_start, count(*) AS total_events,
        count(DISTINCT user_id) AS users, count(DISTINCT firm_id) AS firms
    FROM of_both GROUP BY ALL HAVING count(*) > 0"""
    for grain, start in (("day", "date"), ("month", "month"), ("all", "min(date)"))
)

ORDERED_USAGE_VALUES = f"""{MODELS}
SELECT month, metric, count(*) AS users, max(value) AS max_value, list_sort(list(value)) AS ordered
FROM (
    SELECT month, unnest(['queries', 'active_days', 'documents']) AS metric,
        unnest([total_queries, active_days, coalesce(total_documents_processed, 0)]) AS value
    FROM user_months)
GROUP BY ALL
"""

ORDERED_ARRIVAL_LAGS = """
SELECT received_at::DATE AS received_date, count(*) AS events,
    count(*) FILTER (seconds > 86400) AS late_events, list_sort(list(seconds)) AS ordered
FROM (
    SELECT *, datediff('microsecond', created, received_at) // 1000000 AS seconds
    FROM usage_events WHERE created <= received_at)
GROUP BY ALL
"""
