"""Audience metrics: active users, usage frequency and overlap between the feed and the messenger.

Every operator takes the output of :func:`feedgauge.operators.events.app_events` or an aggregate of it. Events
are first reduced to one row per user and period, so per-user windows are bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from feedgauge.functions.columns import explode_rows, total, totals
from feedgauge.functions.dates import GRAINS, explode_periods, period_start
from feedgauge.operators.events import aggregate_counts
from feedgauge.session import spread

FILTER_COLUMNS = ("gender", "os", "country")


def _service_counts() -> list[Column]:
    """Return aggregates that count users by the services they used. Expects one row per user."""
    used_feed = col("feed_rows") > 0
    used_messenger = col("message_rows") > 0
    return [
        count_if(used_feed).alias("feed_users"),
        count_if(used_messenger).alias("message_users"),
        count_if(~used_messenger).alias("feed_only"),
        count_if(~used_feed).alias("message_only"),
        count_if(used_feed & used_messenger).alias("both_services"),
    ]


def user_segments(events: DataFrame) -> DataFrame:
    """Classify users as ``feed_only``, ``message_only`` or ``both``, with row counts and first and last event times."""
    users = events.groupBy("user_id").agg(
        *totals("feed_rows", "message_rows"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
    segment = when(col("message_rows") == 0, "feed_only").when(
        col("feed_rows") == 0, "message_only"
    )
    return users.select(
        "user_id", segment.otherwise("both").alias("segment"), *users.columns[1:]
    )


def overlap(events: DataFrame) -> DataFrame:
    """Return a single row counting the users of each service, of only one, of both and of either."""
    return aggregate_counts(events, "user_id").agg(
        *_service_counts(), count("*").alias("all_users")
    )


def users_by_service(events: DataFrame, grain: str = "day") -> DataFrame:
    """Compute the service counts of :func:`overlap` per calendar period; ``event_date`` is the period's first day."""
    users = aggregate_counts(
        events, period_start("event_date", grain).alias("event_date"), "user_id"
    )
    return users.groupBy("event_date").agg(*_service_counts())


def monthly_users(events: DataFrame) -> DataFrame:
    """Count feed users (``users_act``) and messenger users (``users_mess``) for each month with feed activity."""
    months = users_by_service(events, "month").filter(col("feed_users") > 0)
    return months.selectExpr(
        "event_date AS month", "feed_users AS users_act", "message_users AS users_mess"
    )


def same_day_sender_share(events: DataFrame) -> DataFrame:
    """Compute the share of each day's feed viewers who also sent a message that day."""
    viewers = aggregate_counts(events, "event_date", "user_id").filter(col("views") > 0)
    daily_counts = viewers.groupBy("event_date").agg(
        count("*").alias("viewers"), count_if(col("messages") > 0).alias("senders")
    )
    return daily_counts.withColumn("sender_share", col("senders") / col("viewers"))


def active_users(
    events: DataFrame,
    filters: Sequence[str] = FILTER_COLUMNS,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Compute exact distinct user counts per calendar period for every subset of the filter columns.

    Distinct counts cannot be rolled up, since a user may have several combinations of filter values in
    a period. However, users with the same set of combinations contribute to the same groups. Users are
    therefore pre-aggregated by set, leaving far fewer rows to explode across the subsets. Even for a shared
    account, the set size is bounded by the dashboard's possible filter combinations.
    """
    subsets = [
        subset
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    grouping_sets = explode_rows(
        {
            "filters": ",".join(subset) or "none",
            **{name: col(name) if name in subset else None for name in filters},
        }
        for subset in subsets
    )
    period_keys = ("grain", "period_start")
    visits = spread(
        events.select("user_id", "event_date", *filters).distinct(), "user_id"
    )
    patterns = (
        visits.select(
            "user_id",
            explode_periods("event_date", grains),
            struct(*filters).alias("combination"),
        )
        .groupBy("user_id", *period_keys)
        .agg(sort_array(collect_set("combination")).alias("combinations"))
        .groupBy(*period_keys, "combinations")
        .agg(F.min("user_id").alias("pattern_id"), count("*").alias("users"))
    )
    exploded = patterns.select("*", inline("combinations")).select(
        *period_keys, "pattern_id", "users", grouping_sets
    )
    return (
        exploded.distinct()
        .groupBy(*period_keys, "filters", *filters)
        .agg(*totals("users"))
    )


def rolling_active_users(
    events: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute DAU, exact distinct users over the trailing ``window_sizes`` days, and stickiness.

    Stickiness is DAU divided by the users in the longest window. Each visit covers the days until the user's
    next one, which avoids double counting. Visits are aggregated by date and interval length before being
    exploded into one row per covered day.
    """
    max_days = max(window_sizes)
    next_visit = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    visits = events.select("user_id", "event_date").distinct()
    intervals = visits.select(
        "event_date",
        least(datediff(next_visit, "event_date"), lit(max_days)).alias("days"),
    )
    covered_days = (
        intervals.groupBy("event_date", "days")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    )
    daily_counts = covered_days.groupBy(
        date_add("event_date", col("age")).alias("event_date")
    ).agg(
        total("count", col("age") == 0).alias("dau"),
        *[
            total("count", col("age") < size).alias(f"users_{size}d")
            for size in window_sizes
        ],
    )
    return daily_counts.filter(col("dau") > 0).withColumn(
        "stickiness", col("dau") / col(f"users_{max_days}d")
    )


def headline_figures(
    events: DataFrame, last_day: date, filters: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Compute audience size, service shares, messages, and DAU, WAU and MAU for ``last_day`` per filter option.

    The ``all`` option includes every row; each other option filters on one value of one column.
    """
    agg_exprs = [
        F.max("event_date").alias("event_date"),
        *totals("message_rows", "messages"),
    ]
    unfiltered = {"filter_name": "all", "filter_value": lit(None).cast("string")}
    options = [
        unfiltered,
        *(
            {"filter_name": name, "filter_value": col(name).cast("string")}
            for name in filters
        ),
    ]
    profiles = events.groupBy("user_id", *filters).agg(*agg_exprs)
    users = (
        profiles.select("*", explode_rows(options))
        .groupBy("filter_name", "filter_value", "user_id")
        .agg(*agg_exprs)
    )
    # A placeholder row with a null user_id keeps the unfiltered option on the dashboard when the logs are empty.
    placeholder = events.sparkSession.range(1).select(explode_rows([unfiltered]))
    user_count = count("user_id")
    return (
        users.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("filter_name", "filter_value")
        .agg(
            user_count.alias("total_users"),
            try_divide(count_if(col("message_rows") == 0), user_count).alias(
                "feed_only_share"
            ),
            try_divide(count_if(col("message_rows") > 0), user_count).alias(
                "messenger_share"
            ),
            total("messages").alias("messages"),
            *[
                count_if(col("event_date") >= period_start(lit(last_day), grain)).alias(
                    name
                )
                for name, grain in zip(("dau", "wau", "mau"), GRAINS)
            ],
        )
    )
