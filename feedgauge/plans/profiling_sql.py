"""DuckDB reference queries for the data profiling jobs."""

from feedgauge.plans.common_sql import CTR, VIEWS_LIKES, WITH_LOGS

GROUP_SIZES = f"{WITH_LOGS} SELECT exp_group, count(DISTINCT user_id) AS users FROM feed GROUP BY ALL"

FEED_COMPLETENESS = f"""{WITH_LOGS}
SELECT event_date, count(*) AS row_count, count(post_id) AS with_post_id, count(action) AS with_action,
       count(gender) AS with_gender, count(age) AS with_age, count(os) AS with_os, count(source) AS with_source,
       count(country) AS with_country, count(exp_group) AS with_exp_group
FROM feed GROUP BY ALL
"""

ACTION_MIX = f"""{WITH_LOGS}
SELECT event_date, os, {VIEWS_LIKES}, count(*) - views - likes AS other_rows FROM feed GROUP BY event_date, os
"""

ATTRIBUTE_VALUES = f"""{WITH_LOGS}
SELECT DISTINCT unnest(['gender', 'age', 'os', 'source', 'country']) AS attribute,
       unnest([gender::VARCHAR, age::VARCHAR, os, source, country]) AS value
FROM logs
"""

COUNTRY_COVERAGE = f"""{WITH_LOGS}
SELECT event_date, country, nullif(count(*) FILTER (service = 'feed'), 0) AS feed_rows,
       nullif(count(*) FILTER (service = 'messenger'), 0) AS message_rows
FROM logs GROUP BY ALL
"""

MESSAGING_INTENSITY = f"""
SELECT *, message_rows / feed_rows AS intensity FROM ({COUNTRY_COVERAGE}) WHERE intensity IS NOT NULL
"""

PLATFORM_VIEWS = f"""{WITH_LOGS}
SELECT event_date, country, count(*) FILTER (os = 'Android') AS android, count(*) FILTER (os = 'iOS') AS ios,
       count(*) - android - ios AS other
FROM feed WHERE action = 'view' GROUP BY ALL
"""

COUNTRY_CTR = f"""{WITH_LOGS}
SELECT country, sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(likes / nullif(views, 0)) AS mean_ctr
FROM (SELECT country, user_id, {VIEWS_LIKES} FROM feed GROUP BY ALL) GROUP BY ALL
"""

AGE_CTR = f"""{WITH_LOGS}
SELECT gender, age, {VIEWS_LIKES}, round_even({CTR} * 100 * 100, 0) / 100 AS ctr FROM feed GROUP BY ALL
"""

POST_CTR_DISTRIBUTION = f"""{WITH_LOGS}
SELECT ctr, count(*) AS posts
FROM (SELECT floor({CTR} * 100) / 100 AS ctr FROM feed WHERE post_id IS NOT NULL GROUP BY post_id)
WHERE ctr IS NOT NULL GROUP BY ALL
"""

VIEWS_BY_SOURCE = f"""{WITH_LOGS}
SELECT source, avg(views) AS mean_views, var_pop(views) AS var_views, stddev_samp(views) AS std_views
FROM (SELECT source, user_id, {VIEWS_LIKES} FROM feed GROUP BY ALL) GROUP BY ALL
"""

ACTIVE_DAYS_DISTRIBUTION = f"""{WITH_LOGS}
SELECT active_days, count(*) AS users
FROM (SELECT count(DISTINCT event_date) AS active_days FROM logs GROUP BY user_id) GROUP BY ALL
"""

RECENCY_DISTRIBUTION = f"""{WITH_LOGS}
SELECT days_ago, count(*) AS users
FROM (
    SELECT (DATE '2025-01-11' - max(event_date))::INT AS days_ago FROM logs WHERE event_date <= '2025-01-11'
    GROUP BY user_id
) GROUP BY ALL
"""

COUNTRY_SHARES = f"""{WITH_LOGS}
SELECT event_date, country, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM logs GROUP BY event_date, country
"""

VIEWER_LEADERBOARD = f"""{WITH_LOGS}
SELECT user_id, {VIEWS_LIKES} FROM feed GROUP BY ALL ORDER BY views DESC, likes DESC, user_id
"""
