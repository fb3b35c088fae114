"""DuckDB reference queries for the metrics table ETL jobs."""

from feedgauge.plans.common_sql import LIKES, PROFILES, VIEWS, WITH_LOGS

DIMENSION_SLICES = f"{WITH_LOGS}, {PROFILES} SELECT * FROM slices"
DAILY_ETL = f"{DIMENSION_SLICES} WHERE event_date = DATE '2025-01-10'"
METRICS_TABLE_PUBLISH = DAILY_ETL
ETL_BACKFILL = f"{DIMENSION_SLICES} WHERE event_date < DATE '2025-01-11'"
USER_ACTIVITY_DAILY = f"{WITH_LOGS}, {PROFILES} SELECT * FROM profiles"
USER_FEED_DAILY = f"{WITH_LOGS}, {PROFILES} SELECT * FROM feed_profiles"
SENDER_ACTIVITY_DAILY = f"{WITH_LOGS}, {PROFILES} SELECT * FROM sender_profiles"

METRICS_TABLE_UPSERT = f"""{DIMENSION_SLICES} WHERE event_date BETWEEN '2025-01-04' AND '2025-01-10'
UNION ALL SELECT * FROM user_metrics_daily WHERE event_date NOT BETWEEN '2025-01-04' AND '2025-01-10'
"""

METRICS_TABLE_FILL = f"""{ETL_BACKFILL} AND event_date NOT IN (SELECT event_date FROM user_metrics_daily)
UNION ALL SELECT * FROM user_metrics_daily
"""

LATE_DAY_RESTATEMENT = f"""{WITH_LOGS}
SELECT event_date,
       count(*) FILTER (missed AND service = 'feed') AS missed_feed_rows,
       count(*) FILTER (missed AND service = 'messenger') AS missed_message_rows,
       count(DISTINCT user_id) FILTER (missed) AS affected_users,
       count(*) FILTER (action = 'view' AND NOT missed) AS views_before, {VIEWS} AS views_after,
       count(*) FILTER (action = 'like' AND NOT missed) AS likes_before, {LIKES} AS likes_after,
       count(receiver_id) FILTER (NOT missed) AS messages_before, count(receiver_id) AS messages_after
FROM (SELECT *, received_at >= event_date + INTERVAL 40 HOUR AS missed FROM logs)
GROUP BY event_date HAVING bool_or(missed)
"""

METRICS_TABLE_AUDIT = f"""{WITH_LOGS},
days AS (
    SELECT event_date, unnest(['os', 'gender', 'age']) AS dimension
    FROM (SELECT event_date FROM logs UNION SELECT event_date FROM user_metrics_daily)
    WHERE event_date < DATE '2025-01-11'
), kept AS (
    SELECT event_date, dimension, count(*) AS n, count(DISTINCT [dimension_value]) AS slices,
           sum(views) AS views, sum(likes) AS likes, sum(messages_sent) AS messages
    FROM user_metrics_daily GROUP BY ALL
), logged AS (
    SELECT event_date, {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages FROM logs GROUP BY ALL
)
SELECT event_date, dimension, coalesce(n, 0) AS stored_rows, coalesce(slices, 0) AS stored_slices,
       coalesce(k.views, 0)::BIGINT AS stored_views, coalesce(k.likes, 0)::BIGINT AS stored_likes,
       coalesce(k.messages, 0)::BIGINT AS stored_messages, coalesce(l.views, 0) AS log_views,
       coalesce(l.likes, 0) AS log_likes, coalesce(l.messages, 0) AS log_messages,
       CASE WHEN n IS NULL THEN 'missing' WHEN n > slices THEN 'repeated' WHEN l.views IS NULL THEN 'no_log'
            WHEN k.views <> l.views OR k.likes <> l.likes OR k.messages <> l.messages THEN 'mismatch'
            ELSE 'ok' END AS status
FROM days LEFT JOIN kept k USING (event_date, dimension) LEFT JOIN logged l USING (event_date)
"""

USER_MESSAGES_DAILY = f"""{WITH_LOGS},
sent AS (
    SELECT event_date, user_id AS person, count(*) AS n, count(DISTINCT receiver_id) AS contacts
    FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL
), received AS (
    SELECT event_date, receiver_id AS person, count(*) AS n, count(DISTINCT user_id) AS contacts
    FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL
)
SELECT event_date, person AS user_id, coalesce(s.n, 0) AS messages_sent, coalesce(s.contacts, 0) AS users_sent,
       coalesce(r.n, 0) AS messages_received, coalesce(r.contacts, 0) AS users_received
FROM sent s FULL JOIN received r USING (event_date, person)
"""

RECEIVER_SLICES = f"""{WITH_LOGS},
inboxes AS (
    SELECT event_date, receiver_id, count(*) AS messages, count(DISTINCT user_id) AS senders
    FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL
), receivers AS (
    SELECT i.*, os, gender, age,
           NOT EXISTS (FROM msg m WHERE m.user_id = i.receiver_id AND m.event_date = i.event_date) AS silent
    FROM inboxes i LEFT JOIN logs l ON l.user_id = i.receiver_id AND l.event_date <= i.event_date
    QUALIFY row_number() OVER (
        PARTITION BY i.event_date, i.receiver_id
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
)
SELECT event_date, dimension, dimension_value, count(*) AS receivers, sum(messages)::BIGINT AS messages_received,
       sum(senders)::BIGINT AS users_received, count(*) FILTER (silent) AS receive_only_users,
       sum(messages * silent::INT)::BIGINT AS receive_only_messages
FROM (
    SELECT *, unnest(['os', 'gender', 'age']) AS dimension,
           unnest([os, gender::VARCHAR, age::VARCHAR]) AS dimension_value
    FROM receivers
) GROUP BY ALL
"""
