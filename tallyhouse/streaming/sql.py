"""DuckDB reference queries used to test the final output tables of the streaming jobs."""

from tallyhouse.ingest.sql import EVENT_CSV_LOAD
from tallyhouse.models.sql import DAILY_AGGREGATES, MODELS
from tallyhouse.plans.sql import CAUGHT_UP_MODELS

_ON_TIME_PREDICATE = "received_at <= created + INTERVAL 24 HOUR"

STREAM_DAILY_USAGE = f"""{MODELS}
SELECT date, {DAILY_AGGREGATES} FROM of_both WHERE {_ON_TIME_PREDICATE} GROUP BY ALL
"""

STREAM_POWER_SCORES = f"""{MODELS}
SELECT user_id, month, total_queries, active_days, power_user_score, power_user_tier
FROM user_months
"""

STREAM_FIRM_USAGE = f"""{MODELS}
SELECT firm_id, date, total_queries, active_users, firm_size, arr_in_thousands, avg_feedback_score,
    daily_adoption_rate
FROM firm_usage
"""

STREAM_EVENT_DEDUP = f"""{MODELS}
SELECT DISTINCT user_id, firm_id, event_type, num_docs, feedback_score, created
FROM timely WHERE {_ON_TIME_PREDICATE}
"""

STREAM_QUALITY_ALERTS = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS records,
    count(*) FILTER (user_id IS NULL OR firm_id IS NULL) AS null_id_records,
    count(*) FILTER (feedback_score NOT BETWEEN 1 AND 5) AS invalid_score_records,
    if(null_id_records * 20 > records OR invalid_score_records * 10 > records,
        'Critical', 'Warning') AS alert_level
FROM usage_events GROUP BY hour_start
HAVING null_id_records * 50 > records OR invalid_score_records * 20 > records
"""

STREAM_DIM_USER = f"{MODELS} FROM dim_user"

STREAM_DIM_FIRM = f"{MODELS} FROM dim_firm"

STREAM_CSV_INGEST = f"""
SELECT file_date, count(*) FILTER (accepted) AS accepted_lines,
    count(*) FILTER (NOT accepted) AS rejected_lines, sum(num_docs)::BIGINT AS total_documents,
    max(created) AS latest_created
FROM ({EVENT_CSV_LOAD}) GROUP BY ALL
"""

STREAM_WAREHOUSE_REFRESH = f"""{CAUGHT_UP_MODELS}
SELECT date, total_events, unique_users, unique_firms, total_documents, power_users,
    avg_power_score, new_users_cohort, returning_users_cohort, active_firms, total_firm_queries,
    avg_firm_adoption_rate
FROM platform_dashboard
"""
