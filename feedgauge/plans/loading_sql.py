"""DuckDB reference queries for the ingestion jobs."""

from feedgauge.plans.common_sql import WITH_LOGS

FEED_LOG_LOAD = f"""{WITH_LOGS}
SELECT event_date,
       CASE WHEN action IN ('view', 'like') THEN 'loaded' WHEN action IS NULL THEN 'missing_action'
            ELSE 'unknown_action' END AS status,
       count(*) AS row_count, count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time
FROM feed GROUP BY ALL
"""

MESSAGE_LOG_LOAD = f"""{WITH_LOGS}
SELECT CASE WHEN received_at < '2024-11-01' THEN 1 WHEN received_at < '2024-12-01' THEN 2
            WHEN received_at < '2025-01-01' THEN 3 ELSE 4 END AS load_no,
       event_date, count(receiver_id) AS loaded_rows, count(*) FILTER (receiver_id IS NULL) AS rejected_rows,
       count(DISTINCT user_id) FILTER (receiver_id IS NOT NULL) AS senders
FROM msg GROUP BY ALL
"""

_FIELD_TYPES = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "action": "VARCHAR",
    "time": "TIMESTAMP",
    "gender": "INT",
    "age": "INT",
    "os": "VARCHAR",
    "source": "VARCHAR",
    "country": "VARCHAR",
    "exp_group": "INT",
}
_HAS_INVALID_INTEGER = " OR ".join(
    f"(f[{i}] IS NOT NULL AND (NOT regexp_full_match(f[{i}], '-?[0-9]+') OR try_cast(f[{i}] AS {sql_type}) IS NULL))"
    for i, sql_type in enumerate(_FIELD_TYPES.values(), start=1)
    if sql_type.endswith("INT")
)
_TYPED_FIELDS = ", ".join(
    f"CASE status WHEN 'ok' THEN try_cast(f[{i}] AS {sql_type}) END AS {name}"
    for i, (name, sql_type) in enumerate(_FIELD_TYPES.items(), start=1)
)

FEED_EXPORT_INGEST = rf"""
WITH lines AS (
    SELECT DISTINCT file_id, line_no, [nullif(text, '\N') FOR text IN string_split(raw_line, chr(9))] AS f
    FROM feed_exports
), checked AS (
    SELECT *, CASE
        WHEN f IS NULL OR len(f) <> 10 THEN 'field_count'
        WHEN f[1] IS NULL OR f[4] IS NULL THEN 'missing_required'
        WHEN {_HAS_INVALID_INTEGER} THEN 'bad_integer'
        WHEN length(f[4]) <> 19 OR f[4] < '0001'
          OR strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[4] THEN 'bad_time'
        WHEN f[3] IN ('view', 'like') THEN 'ok' ELSE 'bad_action' END AS status
    FROM lines
)
SELECT file_id, line_no, status, {_TYPED_FIELDS} FROM checked
"""
