"""DuckDB reference queries for the dashboard tables."""

from feedgauge.plans.common_sql import WITH_LOGS

_GRAINS = """(
    SELECT *, unnest(['day', 'week', 'month']) AS grain,
           unnest([event_date, date_trunc('week', time)::DATE, date_trunc('month', time)::DATE]) AS period_start
    FROM logs
)"""
_VISITS = "visits AS (SELECT DISTINCT user_id, event_date FROM logs)"

DASHBOARD_REFRESH = f"""{WITH_LOGS}
SELECT CASE grouping(gender, os, country) WHEN 3 THEN 'gender' WHEN 5 THEN 'os' WHEN 6 THEN 'country'
            ELSE 'all' END AS filter_name,
       coalesce(gender::VARCHAR, os, country) AS filter_value,
       count(DISTINCT user_id) AS total_users,
       (total_users - count(DISTINCT sender)) / nullif(total_users, 0) AS feed_only_share,
       count(DISTINCT sender) / nullif(total_users, 0) AS messenger_share,
       count(receiver_id) AS messages,
       count(DISTINCT user_id) FILTER (event_date >= '2025-01-10') AS dau,
       count(DISTINCT user_id) FILTER (event_date >= '2025-01-06') AS wau,
       count(DISTINCT user_id) FILTER (event_date >= '2025-01-01') AS mau
FROM (SELECT *, CASE service WHEN 'messenger' THEN user_id END AS sender FROM logs)
WHERE event_date < '2025-01-11' GROUP BY GROUPING SETS ((), (gender), (os), (country))
"""

AUDIENCE_SEGMENTS = f"""{WITH_LOGS}
SELECT user_id, CASE WHEN max(service) = 'feed' THEN 'feed_only' WHEN min(service) = 'messenger' THEN 'message_only'
                     ELSE 'both' END AS segment,
       count(*) FILTER (service = 'feed') AS feed_rows, count(*) FILTER (service = 'messenger') AS message_rows,
       min(time) AS first_seen, max(time) AS last_seen
FROM logs GROUP BY user_id
"""

ACTIVE_USERS = f"""{WITH_LOGS}
SELECT grain, period_start,
       ['gender,os,country', 'gender,os', 'gender,country', 'gender', 'os,country', 'os', 'country', 'none']
           [grouping(gender, os, country) + 1] AS filters,
       gender, os, country, count(DISTINCT user_id) AS users
FROM {_GRAINS} GROUP BY grain, period_start, CUBE (gender, os, country)
"""

ROLLING_ACTIVE_USERS = f"""{WITH_LOGS}, {_VISITS}
SELECT d.event_date, count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS dau,
       count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, dau / users_30d AS stickiness
FROM (SELECT DISTINCT event_date FROM visits) d JOIN visits v ON v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date
"""

DAILY_USERS_BY_SERVICE = f"""{WITH_LOGS}
SELECT event_date, count(f.user_id) AS feed_users, count(m.user_id) AS message_users,
       count(*) FILTER (m.user_id IS NULL) AS feed_only, count(*) FILTER (f.user_id IS NULL) AS message_only,
       count(*) FILTER (f.user_id = m.user_id) AS both_services
FROM (SELECT DISTINCT event_date, user_id FROM feed) f
FULL JOIN (SELECT DISTINCT event_date, user_id FROM msg) m USING (event_date, user_id)
GROUP BY event_date
"""

SAME_DAY_SENDER_SHARE = f"""{WITH_LOGS}
SELECT event_date, count(*) AS viewers, count(m.user_id) AS senders, senders / viewers AS sender_share
FROM (SELECT DISTINCT event_date, user_id FROM feed WHERE action = 'view')
LEFT JOIN (SELECT DISTINCT event_date, user_id FROM msg WHERE receiver_id IS NOT NULL) m USING (event_date, user_id)
GROUP BY event_date
"""

MESSAGE_VOLUME = f"""{WITH_LOGS},
periods AS (
    SELECT grain, period_start, count(*) AS messages, count(DISTINCT user_id) AS senders
    FROM {_GRAINS} WHERE receiver_id IS NOT NULL GROUP BY ALL
)
SELECT p.*, p.messages / earlier.messages - 1 AS growth
FROM periods p LEFT JOIN periods earlier
  ON p.grain = earlier.grain AND p.period_start = earlier.period_start + ('1 ' || earlier.grain)::INTERVAL
"""

TOP_SENDERS = f"""{WITH_LOGS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS place, user_id, count(*) AS messages,
       count(DISTINCT receiver_id) AS receivers, count(DISTINCT event_date) AS active_days
FROM msg WHERE receiver_id IS NOT NULL GROUP BY user_id ORDER BY place LIMIT 100
"""

RETENTION_COHORTS = f"""{WITH_LOGS}, {_VISITS},
starts AS (SELECT user_id, min(event_date) AS cohort_date FROM visits GROUP BY ALL),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM starts GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_since, count(*) AS users, cohort_size,
       users / cohort_size AS retention
FROM visits JOIN starts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, event_date, cohort_size
"""

RETENTION_BY_SOURCE = f"""{WITH_LOGS}, {_VISITS},
starts AS (
    SELECT user_id, event_date AS first_date, source FROM logs
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1
)
SELECT date_trunc('week', first_date)::DATE AS cohort_week, source, days_since, count(*) AS eligible,
       count(v.user_id) AS retained, count(v.user_id) / count(*) AS retention
FROM (SELECT *, unnest([1, 7, 30]) AS days_since FROM starts) s
LEFT JOIN visits v ON v.user_id = s.user_id AND v.event_date = first_date + days_since
WHERE first_date + days_since <= (SELECT max(event_date) FROM visits) GROUP BY ALL
"""

WEEKLY_LIFECYCLE = f"""{WITH_LOGS},
visits AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week FROM logs),
states AS (
    SELECT week, present.user_id IS NOT NULL AS active, past.user_id IS NOT NULL AS was_active,
           week = min(week) OVER (PARTITION BY user_id) AS is_new
    FROM visits present FULL JOIN (SELECT user_id, week + 7 AS week FROM visits) past USING (user_id, week)
), weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM visits)
SELECT week_start, count(*) FILTER (active) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returned_users,
       count(*) FILTER (NOT active) AS gone_users
FROM weeks LEFT JOIN states ON week = week_start GROUP BY ALL
"""
