"""SQL fragments shared by the DuckDB reference queries. They favour readability over performance."""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
VIEWS_LIKES = f"{VIEWS} AS views, {LIKES} AS likes"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def quarter_hour(timestamp: str) -> str:
    """Return SQL that truncates a timezone-naive timestamp to the start of its 15-minute bucket."""
    return f"time_bucket(INTERVAL 15 MINUTE, {timestamp})"


def _select_log(table: str) -> str:
    return f"""SELECT * REPLACE ({to_utc("time")} AS time, {to_utc("received_at")} AS received_at),
        {to_utc(f"{table}.time")}::DATE AS event_date FROM {table}"""


WITH_LOGS = f"""
WITH feed AS NOT MATERIALIZED ({_select_log("feed_actions")}),
msg AS NOT MATERIALIZED ({_select_log("message_actions")}),
logs AS NOT MATERIALIZED (
    SELECT *, 'feed' AS service FROM feed UNION ALL BY NAME SELECT *, 'messenger' AS service FROM msg
)"""

PROFILES = f"""
feed_profiles AS (SELECT event_date, user_id, os, gender, age, {VIEWS_LIKES} FROM feed GROUP BY ALL),
sent AS (
    SELECT event_date, user_id, os, gender, age,
           count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM msg GROUP BY ALL
), received AS (
    SELECT event_date, receiver_id, count(*) AS messages, count(DISTINCT user_id) AS senders FROM msg GROUP BY ALL
), sender_profiles AS (
    SELECT s.*, coalesce(messages, 0) AS messages_received, coalesce(senders, 0) AS users_received
    FROM sent s LEFT JOIN received r ON s.event_date = r.event_date AND s.user_id = r.receiver_id
), profiles AS (
    SELECT coalesce(f.event_date, s.event_date) AS event_date, coalesce(f.user_id, s.user_id) AS user_id,
           coalesce(f.os, s.os) AS os, coalesce(f.gender, s.gender) AS gender, coalesce(f.age, s.age) AS age,
           coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM feed_profiles f FULL JOIN sender_profiles s
      ON f.event_date = s.event_date AND f.user_id = s.user_id AND f.os IS NOT DISTINCT FROM s.os
     AND f.gender IS NOT DISTINCT FROM s.gender AND f.age IS NOT DISTINCT FROM s.age
), slices AS (
    SELECT event_date, dimension, dimension_value, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
           sum(messages_received)::BIGINT AS messages_received, sum(messages_sent)::BIGINT AS messages_sent,
           sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
    FROM (
        SELECT *, unnest(['os', 'gender', 'age']) AS dimension,
               unnest([os, gender::VARCHAR, age::VARCHAR]) AS dimension_value
        FROM profiles
    ) GROUP BY ALL
)"""


def units(experiments_table: str = "experiments") -> str:
    """Return the CTEs ``assigned`` (feed rows per experiment) and ``units`` (their totals per group and user)."""
    return f"""
assigned AS (
    SELECT experiment_id, exp_group = control_group AS is_control, exp_group = test_group AS is_test, feed.*
    FROM feed JOIN {experiments_table} ON exp_group IN (control_group, test_group) AND event_date BETWEEN start_date AND end_date
), units AS (
    SELECT experiment_id, exp_group, is_control, is_test, user_id, {VIEWS_LIKES}, {CTR} AS ctr, max(time) AS last_time
    FROM assigned GROUP BY ALL
)"""


def metric_points(predicate: str = "true", logs_table: str = "logs") -> str:
    """Return the CTEs ``buckets`` (15-minute aggregates per service) and ``points`` (the six monitored metrics)."""
    return f"""
buckets AS (
    SELECT service, ts, count(DISTINCT user_id) AS users,
           CASE service WHEN 'feed' THEN {VIEWS} END AS views, CASE service WHEN 'feed' THEN {LIKES} END AS likes,
           CASE service WHEN 'messenger' THEN count(receiver_id) END AS mess
    FROM (
        SELECT *, {quarter_hour("time")} AS ts, max(received_at) OVER (PARTITION BY service) AS last_arrival,
               max(time) OVER (PARTITION BY service) AS last_event
        FROM {logs_table}
    ) WHERE {predicate} GROUP BY service, ts
), points AS (
    SELECT * FROM (
        SELECT unnest([CASE service WHEN 'feed' THEN 'users_feed' ELSE 'users_mess' END,
                       'views', 'likes', 'ctr', 'mess']) AS metric,
               ts, unnest([users, views, likes, likes / nullif(views, 0), mess]) AS value
        FROM buckets
    ) WHERE value IS NOT NULL
)"""


def points_with_bands(
    keys: str = "metric", width: int = 3, history: int = 5, ahead: int = 0
) -> str:
    """Return a subquery that adds rolling quartiles, IQR bounds, breach direction and deviation to ``points``."""
    return f"""(
    SELECT *, CASE WHEN value > up + 1e-9 THEN 'above' WHEN value < low - 1e-9 THEN 'below' END AS direction
    FROM (
        SELECT *, avg(q25 - {width} * (q75 - q25)) OVER around AS low,
               avg(q75 + {width} * (q75 - q25)) OVER around AS up
        FROM (
            SELECT *, CASE count(*) OVER earlier WHEN {history} THEN quantile_cont(value, 0.25) OVER earlier END AS q25,
                   CASE count(*) OVER earlier WHEN {history} THEN quantile_cont(value, 0.75) OVER earlier END AS q75,
                   abs(1 - value / nullif(lag(value) OVER (PARTITION BY {keys} ORDER BY ts), 0)) AS deviation
            FROM points
            WINDOW earlier AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN {history} PRECEDING AND 1 PRECEDING)
        )
        WINDOW around AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN {history // 2} PRECEDING AND {ahead} FOLLOWING)
    )
)"""
