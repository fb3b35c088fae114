"""DuckDB reference queries for the ad hoc jobs."""

from feedgauge.plans.common_sql import VIEWS_LIKES, WITH_LOGS

SQL_TEMPLATE_QUERY = f"""{WITH_LOGS},
period AS (SELECT * FROM logs WHERE event_date BETWEEN '2024-10-18' AND '2024-10-31')
SELECT exp_group, count(*) AS users, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       max(views) AS max_user_views,
       count(*) FILTER (user_id IN (SELECT user_id FROM period WHERE receiver_id IS NOT NULL)) AS senders
FROM (SELECT exp_group, user_id, {VIEWS_LIKES} FROM period WHERE service = 'feed' GROUP BY ALL) GROUP BY exp_group
"""

FEED_HEAD_TAIL = f"""{WITH_LOGS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY time, user_id, post_id NULLS FIRST, action NULLS FIRST) AS position,
           count(*) OVER () AS n
    FROM feed
)
SELECT * FROM (
    SELECT unnest(['head', 'tail']) AS side, unnest([position, n + 1 - position])::INT AS place,
           time, user_id, post_id, action
    FROM numbered
) WHERE place <= 15
"""
