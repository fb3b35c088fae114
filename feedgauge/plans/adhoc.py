"""Jobs for running ad hoc SQL and previewing the feed log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, lit

from feedgauge.operators.ranking import top
from feedgauge.plans.defaults import AA_START, AB_END
from feedgauge.sources.sql import run_sql
from feedgauge.sources.tables import FEED, MESSAGES

# The event_date filter enables partition pruning, and the time filter enables row group skipping.
_IN_PERIOD = """event_date BETWEEN :first_day AND :last_day
      AND time >= timestamp(:first_day || ' 00:00:00Z') AND time < timestamp(date_add(:last_day, 1) || ' 00:00:00Z')"""

GROUP_ACTIVITY_TEMPLATE = f"""
WITH users AS (
    SELECT exp_group, user_id, count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM {{db}}.feed_actions
    WHERE {_IN_PERIOD}
    GROUP BY exp_group, user_id
), senders AS (
    SELECT DISTINCT user_id FROM {{db}}.message_actions WHERE receiver_id IS NOT NULL AND {_IN_PERIOD}
)
SELECT exp_group, count(*) AS users, sum(views) AS views, sum(likes) AS likes,
       max(views) AS max_user_views, count(senders.user_id) AS senders
FROM users LEFT JOIN senders ON users.user_id = senders.user_id
GROUP BY exp_group
"""


def sql_template_query(
    spark: SparkSession,
    data_dir: str,
    text: str = GROUP_ACTIVITY_TEMPLATE,
    parameters: Mapping[str, object] | None = None,
    locations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run SQL ``text`` over ``{db}.feed_actions`` and ``{db}.message_actions``, with ``:name`` parameters.

    Both tables also offer ``event_date``. They are read from ``data_dir`` unless ``locations`` names another
    place for them. The default text compares the experiment groups' activity between two dates.
    """
    locations = locations or {}
    tables = {
        log.name: log.read_at(spark, locations.get(log.name, log.location(data_dir)))
        for log in (FEED, MESSAGES)
    }
    default_parameters = (
        {"first_day": AA_START, "last_day": AB_END}
        if text == GROUP_ACTIVITY_TEMPLATE
        else {}
    )
    return run_sql(spark, text, tables, {**default_parameters, **(parameters or {})})


def feed_head_tail(spark: SparkSession, data_dir: str, rows: int = 15) -> DataFrame:
    """Return the first and last ``rows`` feed events, numbered from the start and end of the log respectively."""
    columns = ("time", "user_id", "post_id", "action")
    events = FEED.read(spark, data_dir).select(*columns)
    head, tail = (
        top(events, [direction(name) for name in columns], rows).select(
            lit(side).alias("side"), "place", *columns
        )
        for side, direction in (("head", asc_nulls_first), ("tail", desc_nulls_last))
    )
    return head.union(tail)
