"""DuckDB reference queries for the experiment planning jobs that use no random sampling."""

from feedgauge.plans.common_sql import CTR, VIEWS_LIKES, WITH_LOGS

_POOL = f"""{WITH_LOGS},
week AS (SELECT * FROM feed WHERE event_date BETWEEN '2024-10-18' AND '2024-10-24'),
pool AS (SELECT user_id, {VIEWS_LIKES} FROM week GROUP BY ALL)"""

VIEWS_DISTRIBUTION = f"""{_POOL}
SELECT views, count(*) AS users, count(*) / sum(count(*)) OVER () AS p FROM pool GROUP BY views
"""

CTR_DISTRIBUTION = f"""{_POOL}
SELECT ctr_percent, ctr_percent / 100 AS ctr, count(*) AS users, count(*) / sum(count(*)) OVER () AS p
FROM (SELECT floor({CTR} * 100)::BIGINT AS ctr_percent FROM week GROUP BY event_date, user_id)
WHERE ctr_percent IS NOT NULL GROUP BY ctr_percent
"""

AVAILABLE_SAMPLE = f"""{WITH_LOGS},
days AS (SELECT unnest(generate_series(DATE '2024-10-18', max(event_date), INTERVAL 1 DAY))::DATE AS end_date FROM feed)
SELECT end_date, (end_date - DATE '2024-10-17')::INT AS duration_days, count(DISTINCT user_id) AS users,
       users // 2 AS per_arm
FROM days LEFT JOIN (SELECT DISTINCT user_id, event_date FROM feed) ON event_date BETWEEN '2024-10-18' AND end_date
GROUP BY end_date
"""

REQUIRED_SAMPLE_SIZE = f"""{_POOL},
designs(threshold, triggered) AS (VALUES (30, false), (30, true), (50, false), (50, true)),
tested AS (
    SELECT threshold, triggered, likes,
           CASE WHEN views >= threshold THEN least(likes / views, 1) WHEN views < threshold THEN 0 END AS p
    FROM designs LEFT JOIN pool ON views >= threshold OR NOT triggered
)
SELECT threshold, triggered, count(likes) AS tested_users, var_pop(likes) AS var_control,
       avg(likes * likes + 2.7 * p * likes + 1.35 * p + 0.9 * p * p) - avg(likes + 1.35 * p) ^ 2 AS var_treated,
       avg(1.35 * p) AS effect,
       7.84888 * (var_control + var_treated) / nullif(effect, 0) ^ 2 * (SELECT count(*) FROM pool) / tested_users
           AS n_per_arm
FROM tested GROUP BY threshold, triggered
"""
