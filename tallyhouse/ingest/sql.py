"""DuckDB reference queries used to test the ingestion jobs."""

from tallyhouse.ingest.csv_format import (
    EVENT_FILES,
    FIRM_FILES,
    FORMATS,
    USER_FILES,
    CsvFormat,
)
from tallyhouse.models.sql import TODAY


def _typed(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    if dtype in ("int", "bigint"):
        return f"if(regexp_full_match({expr}, '-?[0-9]+'), TRY_CAST({expr} AS {dtype}), NULL)"
    time_format, sql_type = (
        ("%Y-%m-%d", "DATE") if dtype == "date" else ("%Y-%m-%d %X", "TIMESTAMP")
    )
    parsed = f"try_strptime({expr}, '{time_format}')"
    is_valid = f"strftime({parsed}, '{time_format}') = {expr} AND year({parsed}) > 0"
    return f"if({is_valid}, {parsed}::{sql_type}, NULL)"


def parsed_lines(csv_format: CsvFormat) -> str:
    """Build a query for a format's lines with their source, validation result and typed values."""
    names = list(csv_format.columns)
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    line_pattern = ",".join([field_pattern] * len(names))
    unquoted = (
        f"""nullif(if(f.{n}[1] = '"', replace(f.{n}[2:-2], '""', '"'), f.{n}), '') AS {n}_text"""
        for n in names
    )
    casts = (
        f"{_typed(f'{n}_text', dtype)} AS {n}"
        for n, dtype in csv_format.columns.items()
    )
    cast_checks = (
        f"WHEN {n}_text IS NOT NULL AND {n} IS NULL THEN '{n}'" for n in names
    )
    return f"""
SELECT line_id, file_name, line_no, file_date,
    CASE WHEN NOT regexp_full_match(text, '{field_pattern}(,{field_pattern})*') THEN 'quoting'
        WHEN NOT regexp_full_match(text, '{line_pattern}') THEN 'field_count' {" ".join(cast_checks)} END
        AS problem,
    problem IS NULL AS accepted, {", ".join(f"if(accepted, {n}, NULL) AS {n}" for n in names)}
FROM (SELECT *, {", ".join(casts)} FROM (
    SELECT *, {", ".join(unquoted)} FROM (
        SELECT *, if(suffix(line_text, chr(13)), line_text[:-2], line_text) AS text,
            regexp_extract(text, '^{line_pattern}$', {names}) AS f
        FROM feed_lines WHERE feed = '{csv_format.name}' AND line_no <> 1)
    WHERE text <> ''))
"""


_DETAIL_COLUMNS = "file_name, line_no, problem"

FIRM_CSV_LOAD = (
    f"SELECT * EXCLUDE ({_DETAIL_COLUMNS}, file_date) FROM ({parsed_lines(FIRM_FILES)})"
)

USER_CSV_LOAD = (
    f"SELECT * EXCLUDE ({_DETAIL_COLUMNS}, file_date) FROM ({parsed_lines(USER_FILES)})"
)

EVENT_CSV_LOAD = (
    f"SELECT * EXCLUDE ({_DETAIL_COLUMNS}) FROM ({parsed_lines(EVENT_FILES)})"
)

EVENT_STORE_LOAD = f"""
SELECT created::DATE AS created_date, count(*) AS events, count(file_date) AS added_events,
    count(*) FILTER (feedback_score NOT BETWEEN 1 AND 5) AS invalid_scores,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT firm_id) AS unique_firms,
    sum(num_docs)::BIGINT AS total_documents,
    max(coalesce(file_date, received_at::DATE)) AS last_delivery
FROM (FROM usage_events UNION ALL BY NAME FROM ({EVENT_CSV_LOAD}) WHERE accepted) GROUP BY ALL
"""

CSV_REJECTION_REASONS = f"""
SELECT file_name, file_date, problem, count(*) AS lines, min(line_no) AS first_line_no
FROM ({" UNION ALL BY NAME ".join(map(parsed_lines, FORMATS))}) WHERE NOT accepted GROUP BY ALL
"""

EVENT_VALIDATION = f"""
SELECT user_id, firm_id, event_type, num_docs,
    if(score BETWEEN 1 AND 5, score, NULL) AS feedback_score, created,
    coalesce(score NOT BETWEEN 1 AND 5, false) AS score_invalid,
    timely AND user_id IS NOT NULL AS for_user_model,
    timely AND firm_id IS NOT NULL AS for_firm_model,
    for_user_model AND for_firm_model AS for_dashboard,
    CASE WHEN created IS NULL THEN 'no_date' WHEN NOT timely THEN 'future_date'
        WHEN coalesce(user_id, firm_id) IS NULL THEN 'no_ids'
        WHEN user_id IS NULL THEN 'no_user' WHEN firm_id IS NULL THEN 'no_firm' END AS problem
FROM (
    SELECT * RENAME (feedback_score AS score), coalesce(created::DATE <= {TODAY}, false) AS timely
    FROM usage_events)
"""

EVENT_DEDUP = """
SELECT user_id, firm_id, event_type, created, num_docs, feedback_score, received_at,
    count(*) OVER same_event AS copies
FROM usage_events
WINDOW same_event AS (PARTITION BY user_id, firm_id, event_type, created)
QUALIFY 1 = row_number() OVER (
    same_event ORDER BY received_at, num_docs DESC NULLS LAST, feedback_score DESC NULLS LAST)
"""
