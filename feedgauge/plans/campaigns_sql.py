"""DuckDB reference queries for the campaign jobs."""

from feedgauge.plans.common_sql import CTR, VIEWS, VIEWS_LIKES, WITH_LOGS, to_utc

_PHASES = rf"""{WITH_LOGS},
phases AS (
    SELECT campaign_id, hashtag, phase, start_date + shift * days AS first_day, end_date + shift * days AS last_day
    FROM (
        SELECT *, (end_date - start_date + 1)::INT AS days,
               unnest(['before', 'during', 'after']) AS phase, unnest([-1, 0, 1]) AS shift
        FROM campaigns
    )
), tagged AS (
    SELECT DISTINCT campaign_id, phase, post_id, author_id
    FROM posts JOIN phases ON {to_utc("published_at")}::DATE BETWEEN first_day AND last_day
    WHERE list_contains(regexp_split_to_array(lower(body), '[ \t\n\v\f\r]+'), lower(hashtag))
), phase_rows AS (
    SELECT campaign_id, phase, feed.* FROM feed JOIN phases ON event_date BETWEEN first_day AND last_day
)"""

CAMPAIGN_REPORT = f"""{_PHASES},
days AS (
    SELECT campaign_id, phase, event_date, count(DISTINCT user_id) AS dau, {VIEWS_LIKES},
           count(DISTINCT post_id) FILTER (action = 'view') AS posts_seen
    FROM phase_rows GROUP BY ALL
), reached AS (SELECT campaign_id, phase, count(DISTINCT user_id) AS users FROM phase_rows GROUP BY ALL),
entrants AS (SELECT campaign_id, phase, count(DISTINCT author_id) AS authors FROM tagged GROUP BY ALL)
SELECT campaign_id, phase, count(event_date) AS active_days, avg(dau) AS avg_dau, avg(views) AS avg_views,
       avg(likes) AS avg_likes, avg(likes / nullif(posts_seen, 0)) AS avg_likes_per_post,
       coalesce(max(users), 0) AS reach, coalesce(max(authors), 0) AS participants
FROM phases LEFT JOIN days USING (campaign_id, phase) LEFT JOIN reached USING (campaign_id, phase)
LEFT JOIN entrants USING (campaign_id, phase) GROUP BY ALL
"""

CAMPAIGN_TOP_POSTS = f"""{_PHASES}
SELECT campaign_id, (row_number() OVER (PARTITION BY campaign_id ORDER BY likes DESC, post_id))::INT AS place,
       post_id, author_id, likes, views
FROM (
    SELECT campaign_id, post_id, author_id, {VIEWS_LIKES}
    FROM tagged LEFT JOIN phase_rows USING (campaign_id, phase, post_id) WHERE phase = 'during' GROUP BY ALL
) QUALIFY place <= 3
"""

CAMPAIGN_PARTICIPANT_ACTIVITY = f"""{_PHASES}
SELECT r.campaign_id, phase, author_id IS NOT NULL AS is_participant, count(DISTINCT user_id) AS users, {VIEWS_LIKES},
       {VIEWS} / count(DISTINCT user_id) AS views_per_user, {CTR} AS ctr
FROM phase_rows r LEFT JOIN (SELECT DISTINCT campaign_id, author_id FROM tagged WHERE phase = 'during') p
  ON p.campaign_id = r.campaign_id AND author_id = user_id
GROUP BY ALL
"""

MOST_LIKED_POSTS = f"""{WITH_LOGS}
SELECT *, (row_number() OVER (ORDER BY likes DESC, post_id))::INT AS place
FROM (
    SELECT post_id, {VIEWS_LIKES} FROM feed
    WHERE event_date BETWEEN '2024-11-08' AND '2024-11-14' AND post_id IS NOT NULL GROUP BY ALL
) QUALIFY place <= 3
"""
