"""DuckDB reference queries for the forecast inputs and the basic damped-trend fit."""

from feedgauge.plans.common_sql import WITH_LOGS

_HISTORY = "event_date BETWEEN '2024-09-28' AND '2024-12-12'"


def _z_score(column: str, window_spec: str = "") -> str:
    return f"({column} - avg({column}) OVER ({window_spec})) / nullif(stddev_samp({column}) OVER ({window_spec}), 0)"


ACTIVITY_SERIES = f"""{WITH_LOGS}
SELECT *, {_z_score("dau")} AS dau_stand, {_z_score("total_activity")} AS act_stand
FROM (
    SELECT *, actions + actions_mes AS total_activity,
           (event_date BETWEEN '2024-11-08' AND '2024-11-19')::INT AS anomaly
    FROM (SELECT event_date, count(DISTINCT user_id) AS dau, count(action) AS actions FROM feed GROUP BY ALL)
    JOIN (SELECT event_date, count(receiver_id) AS actions_mes FROM msg GROUP BY ALL) USING (event_date)
    WHERE {_HISTORY}
)
"""

_COUNTRY_DAYS = f"""{WITH_LOGS},
calendar AS (SELECT country, unnest(range(76))::INT AS t FROM (SELECT DISTINCT country FROM logs WHERE {_HISTORY})),
days AS (
    SELECT c.country, t, DATE '2024-09-28' + t AS event_date, count(action) + count(receiver_id) AS activity,
           count(DISTINCT user_id) FILTER (service = 'feed') AS dau
    FROM calendar c LEFT JOIN logs l
      ON c.country IS NOT DISTINCT FROM l.country AND l.event_date = DATE '2024-09-28' + t
    GROUP BY c.country, t
)"""

STANDARDIZED_ACTIVITY = f"""{_COUNTRY_DAYS}
SELECT * EXCLUDE (t), {_z_score("activity", "PARTITION BY country")} AS act_stand,
       {_z_score("dau", "PARTITION BY country")} AS dau_stand
FROM days
"""

NAIVE_FORECAST = f"""{_COUNTRY_DAYS}
SELECT country, event_date + unnest(range(1, 31))::INT AS forecast_date, activity AS prediction FROM days WHERE t = 75
"""

DAMPED_TREND_FIT = f"""{_COUNTRY_DAYS.replace("WITH", "WITH RECURSIVE", 1)},
terms AS (SELECT *, unnest(['linear', 'loglinear']) AS trend, unnest([t, ln(1 + t)]) AS g FROM days),
residuals AS MATERIALIZED (
    SELECT country, trend, t, regr_intercept(activity, g) OVER series AS intercept,
           regr_slope(activity, g) OVER series AS rise, activity - intercept - rise * g AS r,
           intercept + rise * CASE trend WHEN 'linear' THEN 105 ELSE ln(106) END AS line_ahead
    FROM terms WINDOW series AS (PARTITION BY country, trend)
), rates AS (SELECT unnest([0.1, 0.3, 0.5, 0.7, 0.9])::DOUBLE AS rate),
states AS (
    SELECT country, trend, line_ahead, x.rate AS a, y.rate AS c, 0 AS t,
           0::DOUBLE AS sse, 0::DOUBLE AS level, 0::DOUBLE AS slope
    FROM residuals, rates x, rates y WHERE t = 0
    UNION ALL
    SELECT s.country, s.trend, s.line_ahead, a, c, s.t + 1, sse + (r - level - 0.8 * slope) ^ 2,
           r - (1 - a) * (r - level - 0.8 * slope), 0.8 * slope + a * c * (r - level - 0.8 * slope)
    FROM states s JOIN residuals d ON s.country IS NOT DISTINCT FROM d.country AND s.trend = d.trend AND s.t = d.t
), best AS (
    SELECT * FROM states WHERE t = 76 QUALIFY sse <= min(sse) OVER (PARTITION BY country, trend) + 1e-9
)
SELECT country, trend, a, c, sse, level, slope, line_ahead + level + slope * 4 * (1 - 0.8 ^ 30) AS day_30
FROM best QUALIFY row_number() OVER (PARTITION BY country, trend ORDER BY a, c) = 1
"""
