"""Equivalent DuckDB queries for the activity trends."""

from feedgauge.plans.common_sql import VIEWS_LIKES, WITH_LOGS, quarter_hour

_DAYS = f"""{WITH_LOGS},
service_days AS (SELECT service, event_date, count(DISTINCT user_id) AS users FROM logs GROUP BY ALL),
feed_days AS (SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS_LIKES} FROM feed GROUP BY ALL)"""

COLLECTOR_LOAD = f"{WITH_LOGS} SELECT {quarter_hour('received_at')} AS ts, count(*) AS events FROM logs GROUP BY ALL"

ARRIVAL_DELAYS = f"""{WITH_LOGS}
SELECT service, event_date, received_at::DATE AS received_date, count(*) AS events FROM logs GROUP BY ALL
"""

DAILY_RHYTHM = f"""{WITH_LOGS}
SELECT strftime({quarter_hour("time")}, '%H:%M') AS hm, {VIEWS_LIKES} FROM feed GROUP BY ALL
"""

MONTHLY_TOTALS = f"""{WITH_LOGS}
SELECT date_trunc('month', time)::DATE AS month, {VIEWS_LIKES}, count(receiver_id) AS messages FROM logs GROUP BY ALL
"""

WEEKLY_SOURCE_TOTALS = f"""{WITH_LOGS}
SELECT date_trunc('week', time)::DATE AS week_start, source, {VIEWS_LIKES}, count(receiver_id) AS messages
FROM logs GROUP BY ALL
"""

QUIETEST_DAYS = f"""{_DAYS}
SELECT service, date_trunc('week', event_date)::DATE AS week_start, event_date, users FROM service_days
QUALIFY row_number() OVER (PARTITION BY service, week_start ORDER BY users, event_date) = 1
"""

AUDIENCE_CHANGES = f"""{_DAYS}
SELECT *, lag(users) OVER (PARTITION BY service ORDER BY event_date) AS previous_users FROM service_days
"""

SMOOTHED_AUDIENCE = f"""{_DAYS}
SELECT *, avg(users) OVER (PARTITION BY service ORDER BY event_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
              AS smoothed_users
FROM service_days
"""

DAILY_OVERVIEW = f"""{_DAYS}
SELECT * FROM feed_days NATURAL JOIN (
    SELECT event_date, count(DISTINCT user_id) AS senders, count(receiver_id) AS messages FROM msg GROUP BY ALL
)
"""

ENGAGEMENT_PER_USER = f"""{_DAYS}
SELECT event_date, views / dau AS views_per_user, likes / dau AS likes_per_user,
       (views + likes) / dau AS actions_per_user
FROM feed_days
"""

FLAGGED_FEED_DAYS = f"""{_DAYS}
SELECT *, (event_date BETWEEN '2024-11-08' AND '2024-11-19')::INT AS in_campaign FROM feed_days
"""
