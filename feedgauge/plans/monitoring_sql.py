"""DuckDB reference queries for the monitoring jobs."""

from feedgauge.plans.common_sql import (
    CTR,
    VIEWS_LIKES,
    WITH_LOGS,
    points_with_bands,
    metric_points,
    quarter_hour,
)

_FINISHED = "time < '2025-01-11 16:00:00'"
_ALL_POINTS = f"{WITH_LOGS}, {metric_points()}"
_FINISHED_POINTS = f"{WITH_LOGS}, {metric_points(_FINISHED)}"
_SINCE_YESTERDAY = f"{_FINISHED} AND time >= '2025-01-10'"
_RECENT_POINTS = f"{WITH_LOGS}, {metric_points(_SINCE_YESTERDAY)}"
_LABELS = "ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm"

METRIC_HISTORY = f"{_ALL_POINTS} SELECT * FROM points"
LATEST_METRICS = f"{METRIC_HISTORY} QUALIFY ts = max(ts) OVER (PARTITION BY metric)"
METRIC_QUARTILES = f"{_ALL_POINTS} SELECT metric, ts, value, q25, q75 FROM {points_with_bands(history=12)}"
IQR_BANDS = f"{_ALL_POINTS} SELECT metric, ts, value, q25, q75, low, up FROM {points_with_bands(ahead=2)}"

ANOMALY_ALERT_RUN = f"""{_RECENT_POINTS}
SELECT metric, ts, value, low, up, deviation, direction IS NOT NULL AS is_alert
FROM {points_with_bands()} QUALIFY ts = max(ts) OVER (PARTITION BY metric)
"""

ANOMALY_REPLAY = f"""{_FINISHED_POINTS}
SELECT metric, ts, value, low, up, direction, deviation FROM {points_with_bands()} WHERE direction IS NOT NULL
"""

FEED_METRICS_15M = f"""{_RECENT_POINTS}
SELECT {_LABELS}, users AS users_feed, views, likes, likes / nullif(views, 0) AS ctr FROM buckets WHERE service = 'feed'
"""

MESSAGE_METRICS_15M = f"""{_RECENT_POINTS}
SELECT {_LABELS}, users AS users_mess, mess FROM buckets WHERE service = 'messenger'
"""

METRICS_15M = f"""{WITH_LOGS},
grid AS (
    SELECT unnest(generate_series({quarter_hour("min(time)")}, TIMESTAMP '2025-01-11 15:45', INTERVAL 15 MINUTE)) AS ts
    FROM logs
)
SELECT {_LABELS}, count(DISTINCT user_id) FILTER (service = 'feed') AS users_feed, {VIEWS_LIKES}, {CTR} AS ctr,
       count(DISTINCT user_id) FILTER (service = 'messenger') AS users_mess, count(receiver_id) AS mess
FROM grid LEFT JOIN logs ON ts = {quarter_hour("time")} GROUP BY ts
"""

SEGMENT_ANOMALIES = f"""{WITH_LOGS},
points AS (
    SELECT os, source, country, unnest(['users_feed', 'views', 'likes']) AS metric, ts,
           unnest([users, views, likes])::DOUBLE AS value
    FROM (
        SELECT os, source, country, {quarter_hour("time")} AS ts, count(DISTINCT user_id) AS users, {VIEWS_LIKES}
        FROM feed WHERE {_FINISHED} GROUP BY ALL
    )
)
SELECT os, source, country, metric, ts, value, low, up
FROM {points_with_bands("os, source, country, metric")} WHERE direction IS NOT NULL
"""

OUTAGE_GAPS = f"""{WITH_LOGS},
counts AS (
    SELECT service, platform, {quarter_hour("time")} AS ts, count(*) AS n
    FROM (
        SELECT service, 'all' AS platform, time FROM logs
        UNION ALL SELECT service, os, time FROM logs WHERE os IN ('Android', 'iOS')
    ) GROUP BY ALL
)
SELECT a.service, a.platform, a.ts + INTERVAL 15 MINUTE AS gap_start, b.ts AS gap_end,
       date_diff('minute', a.ts, b.ts) // 15 - 1 AS silent_buckets, a.n AS rows_before, b.n AS rows_after
FROM counts a ASOF JOIN counts b ON a.service = b.service AND a.platform = b.platform AND a.ts < b.ts
WHERE silent_buckets > 0
"""

ALERT_THRESHOLD_SWEEP = _FINISHED_POINTS + " UNION ALL ".join(
    f"""
SELECT metric, {width} AS a, {history} AS n, count(low) AS points_checked, count(*) FILTER (direction = 'above') AS alerts_above,
       count(*) FILTER (direction = 'below') AS alerts_below
FROM {points_with_bands(width=width, history=history)} GROUP BY metric"""
    for width in (2, 3, 4, 5)
    for history in (5, 9, 13)
)
