"""Equivalent DuckDB queries for the reports."""

from feedgauge.plans.common_sql import CTR, LIKES, VIEWS_LIKES, WITH_LOGS

_LAST_WEEK = "event_date BETWEEN '2025-01-04' AND '2025-01-10'"

_DAYS = f"""{WITH_LOGS},
kpis AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS_LIKES}, round_even({CTR} * 100 * 100, 0) / 100 AS ctr
    FROM feed GROUP BY ALL
), digests AS (
    SELECT *, concat_ws(chr(10), 'Feed on ' || event_date, 'DAU: ' || dau, 'Views: ' || views, 'Likes: ' || likes,
                        'CTR: ' || coalesce(ctr || '%', 'n/a')) AS message
    FROM kpis
)"""

FEED_KPIS = f"{_DAYS} SELECT * FROM kpis WHERE {_LAST_WEEK}"
FEED_DIGEST_ARCHIVE = f"{_DAYS} SELECT event_date, message FROM digests"
FEED_DIGEST = (
    f"{FEED_DIGEST_ARCHIVE} WHERE {_LAST_WEEK} ORDER BY event_date DESC LIMIT 1"
)
FEED_REPORT = f"""{_DAYS}
SELECT * REPLACE (CASE WHEN event_date = max(event_date) OVER () THEN message END AS message)
FROM digests WHERE {_LAST_WEEK}
"""


def _users(
    set_operator: str, left_table: str = "feed", right_table: str = "msg"
) -> str:
    return f"(SELECT count(*) FROM (SELECT user_id FROM {left_table} {set_operator} SELECT user_id FROM {right_table}))"


_OVERLAP = f"""
SELECT (SELECT count(DISTINCT user_id) FROM feed) AS feed_users,
       (SELECT count(DISTINCT user_id) FROM msg) AS message_users,
       {_users("EXCEPT")} AS feed_only, {_users("EXCEPT", "msg", "feed")} AS message_only,
       {_users("INTERSECT")} AS both_services, {_users("UNION")} AS all_users
"""

_MONTHS = """
SELECT month, users_act, coalesce(users_mess, 0) AS users_mess
FROM (SELECT date_trunc('month', time)::DATE AS month, count(DISTINCT user_id) AS users_act FROM feed GROUP BY ALL)
LEFT JOIN (SELECT date_trunc('month', time)::DATE AS month, count(DISTINCT user_id) AS users_mess FROM msg GROUP BY ALL)
USING (month)
"""


def _funnel(segment: str, predicate: str = _LAST_WEEK) -> str:
    return f"""
SELECT *, likes / nullif(views, 0) AS ctr, count_letter / nullif(likes, 0) AS cr
FROM (SELECT event_date, {segment}, {VIEWS_LIKES} FROM feed GROUP BY ALL)
JOIN (SELECT event_date, {segment}, count(receiver_id) AS count_letter FROM msg GROUP BY ALL)
USING (event_date, {segment}) WHERE {predicate}
"""


AUDIENCE_OVERLAP = f"{WITH_LOGS} {_OVERLAP}"
MAU_BY_SERVICE = f"{WITH_LOGS} {_MONTHS}"
FUNNEL_BY_OS = f"{WITH_LOGS} {_funnel('os')}"
FUNNEL_BY_SOURCE = f"{WITH_LOGS} {_funnel('source')}"
FUNNEL_HISTORY = f"{WITH_LOGS} {_funnel('os, source', 'true')}"

AUDIENCE_DIGEST = f"""{WITH_LOGS}
SELECT concat_ws(chr(10), 'App audience', 'All users: ' || all_users, 'Feed users: ' || feed_users,
                 'Feed only: ' || feed_only, 'Messenger only: ' || message_only,
                 'Both services: ' || both_services) AS message
FROM ({_OVERLAP})
"""

AUDIENCE_SHARES = f"""{WITH_LOGS}
SELECT all_users AS total_users, feed_only / nullif(all_users, 0) AS feed_only_share,
       message_users / nullif(all_users, 0) AS messenger_share
FROM ({_OVERLAP})
"""

_FUNNEL_METRICS = "unnest(['views', 'likes', 'count_letter', 'ctr', 'cr']), unnest([views, likes, count_letter, ctr, cr])"

APP_REPORT = f"""{WITH_LOGS}
SELECT 'audience' AS section, NULL::DATE AS period, NULL::VARCHAR AS segment,
       unnest(['feed_only', 'message_only', 'both', 'feed_users', 'all_users']) AS metric,
       unnest([feed_only, message_only, both_services, feed_users, all_users])::DOUBLE AS value
FROM ({_OVERLAP})
UNION ALL
SELECT 'mau', month, NULL, unnest(['users_act', 'users_mess']), unnest([users_act, users_mess]) FROM ({_MONTHS})
UNION ALL SELECT 'os', event_date, os, {_FUNNEL_METRICS} FROM ({_funnel("os")})
UNION ALL SELECT 'source', event_date, source, {_FUNNEL_METRICS} FROM ({_funnel("source")})
"""

LIKES_PER_POST = f"""{WITH_LOGS}
SELECT event_date, {LIKES} AS likes, count(DISTINCT post_id) FILTER (action = 'view') AS posts_seen,
       likes / nullif(posts_seen, 0) AS likes_per_post
FROM feed GROUP BY event_date
"""

ORDERED_USER_FUNNEL = f"""{WITH_LOGS},
viewed AS (
    SELECT DISTINCT ON (event_date, user_id) event_date, user_id, os, source, time AS viewed_at
    FROM feed WHERE action = 'view' ORDER BY time, os NULLS FIRST, source NULLS FIRST
), liked AS (
    SELECT *, (
        SELECT min(time) FROM feed f
        WHERE f.event_date = v.event_date AND f.user_id = v.user_id AND action = 'like' AND time >= viewed_at
    ) AS liked_at FROM viewed v
), sent AS (
    SELECT *, (
        SELECT min(time) FROM msg m
        WHERE m.event_date = l.event_date AND m.user_id = l.user_id AND receiver_id IS NOT NULL AND time >= liked_at
    ) AS sent_at FROM liked l
)
SELECT event_date, os, source, count(*) AS viewers, count(liked_at) AS likers, count(sent_at) AS senders,
       median((epoch_us(liked_at) - epoch_us(viewed_at)) / 1e6) AS seconds_to_like,
       median((epoch_us(sent_at) - epoch_us(liked_at)) / 1e6) AS seconds_to_message
FROM sent GROUP BY ALL
"""
