"""Equivalent DuckDB queries for the streaming jobs' results after all available input is processed."""

from feedgauge.plans.common_sql import (
    PROFILES,
    WITH_LOGS,
    points_with_bands,
    metric_points,
    quarter_hour,
    units,
)

_WINDOW_END = "ts + INTERVAL 15 MINUTE"
_ALERTS = f"SELECT metric, ts, value, low, up, deviation FROM {points_with_bands()} WHERE direction IS NOT NULL"
_VALID_TIMESTAMP_LOGS = (
    "logs WHERE time <= date_trunc('second', received_at) + INTERVAL 5 MINUTE"
)
_BEHIND_WATERMARK = metric_points(
    f"{_WINDOW_END} <= last_event - INTERVAL 15 MINUTE", _VALID_TIMESTAMP_LOGS
)

STREAM_METRICS_15M = f"{WITH_LOGS}, {metric_points(f'{_WINDOW_END} <= last_event')} SELECT * FROM buckets"
STREAM_ALERTS = f"{WITH_LOGS}, {metric_points(f'received_at < {_WINDOW_END} AND {_WINDOW_END} <= last_arrival')} {_ALERTS}"
STREAM_DAILY_METRICS = f"{WITH_LOGS}, {PROFILES} SELECT * FROM slices"
LIVE_BUCKETS = f"{WITH_LOGS}, {_BEHIND_WATERMARK} SELECT * FROM buckets"
LIVE_ALERTS = f"{WITH_LOGS}, {_BEHIND_WATERMARK} {_ALERTS}"

STREAM_LATE_DATA = f"""{WITH_LOGS}
SELECT ts, count(*) FILTER (kind = 'on time') AS on_time_rows, count(*) FILTER (kind = 'late') AS late_rows,
       count(*) FILTER (kind = 'dropped') AS dropped_rows,
       count(DISTINCT user_id) FILTER (kind <> 'dropped') AS users_feed,
       count(*) FILTER (kind <> 'dropped' AND action = 'view') AS views,
       count(*) FILTER (kind <> 'dropped' AND action = 'like') AS likes
FROM (
    SELECT *, {quarter_hour("time")} AS ts,
           CASE WHEN received_at < {_WINDOW_END} THEN 'on time' WHEN received_at::DATE - event_date >= 2 THEN 'dropped'
                ELSE 'late' END AS kind
    FROM feed
) GROUP BY ts
"""

STREAM_SAME_DAY_SENDERS = f"""{WITH_LOGS}
SELECT event_date, user_id, f.earliest AS first_view, m.earliest AS first_message, f.n AS views, m.n AS messages
FROM (SELECT event_date, user_id, min(time) AS earliest, count(*) AS n FROM feed WHERE action = 'view' GROUP BY ALL) f
JOIN (
    SELECT event_date, user_id, min(time) AS earliest, count(*) AS n FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL
) m USING (event_date, user_id)
"""

STREAM_EXPERIMENT_TOTALS = f"""{WITH_LOGS}, {units()}
SELECT experiment_id, exp_group, count(*) AS users, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr, max(last_time) AS last_time
FROM units GROUP BY ALL
"""

STREAM_EXPORT_INGEST = """
SELECT file_id, count(*) AS delivered_rows, count(DISTINCT line_no) AS landed_lines,
       count(DISTINCT line_no) FILTER (len(string_split(raw_line, chr(9))) IS DISTINCT FROM 10) AS malformed_lines,
       max(line_no) AS last_line_no
FROM feed_exports GROUP BY file_id
"""
