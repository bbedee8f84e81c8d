"""DuckDB reference queries used to test the exactly reproducible parts of the ML jobs."""

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import last_month_end
from tallyhouse.models.sql import MODELS, models, month_range

_MONTH_END = last_month_end(RUN_DATE)

MONTHS_WITH_NEXT_SCORE = f"""{models(_MONTH_END)}
SELECT m.*, coalesce(n.power_user_score, 0) AS next_score, had_low_rating
FROM user_months m
JOIN (SELECT user_id, month, count(*) FILTER (rating <= 2) > 0 AS had_low_rating
    FROM of_users GROUP BY ALL) USING (user_id, month)
LEFT JOIN user_months n ON n.user_id = m.user_id AND n.month = m.month + INTERVAL 1 MONTH
"""

FEATURE_MIX = f"""{MODELS}
SELECT user_id, sum(assistant_queries) / sum(total_queries) AS assistant_share,
    sum(vault_queries) / sum(total_queries) AS vault_share,
    sum(workflow_queries) / sum(total_queries) AS workflow_share
FROM user_months GROUP BY ALL
"""

TIER_MIX_PROJECTION = f"""{models(_MONTH_END)},
states AS (SELECT unnest(['power', 'high', 'medium', 'low', 'inactive', 'absent']) AS state),
history AS (
    SELECT coalesce(lower(split_part(power_user_tier, ' ', 1)), 'absent') AS state,
        lead(state) OVER (PARTITION BY user_id ORDER BY month) AS target
    FROM (SELECT user_id, {month_range("min(month)", f"DATE '{_MONTH_END}'")} AS month
        FROM user_months GROUP BY user_id)
    LEFT JOIN user_months USING (user_id, month)),
chances AS (
    SELECT state, coalesce(target, state) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM states LEFT JOIN (FROM history WHERE target IS NOT NULL) USING (state)
    GROUP BY state, target),
steps AS (
    SELECT 0 AS months_ahead, state, count(*)::DOUBLE AS users
    FROM history WHERE target IS NULL GROUP BY ALL
    UNION ALL
    SELECT months_ahead + 1, target, sum(users * chance)
    FROM steps JOIN chances USING (state) WHERE months_ahead < 12 GROUP BY ALL)
SELECT months_ahead, state, coalesce(users, 0) AS expected_users
FROM (SELECT unnest(range(13))::INT AS months_ahead, state FROM states)
LEFT JOIN steps USING (months_ahead, state)
"""
