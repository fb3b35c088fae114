"""Hashtag campaign analysis: entries, winners and feed engagement before, during and after each campaign."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    lower,
    row_number,
    split,
)

from feedgauge.functions.columns import explode_rows, totals
from feedgauge.functions.dates import utc_date
from feedgauge.functions.events import ctr, views_and_likes
from feedgauge.operators import engagement
from feedgauge.operators.joins import DateRanges

PHASE_KEYS = ["campaign_id", "phase"]
# Offset of each phase from the campaign dates, in multiples of the campaign duration.
PHASE_SHIFTS = {"before": -1, "during": 0, "after": 1}


class Campaigns:
    """Per-phase analysis of a campaign catalog.

    The ``before`` and ``after`` phases are adjacent to the campaign and have the same duration.
    The feed and posts are filtered to the dates around the selected ``phases``.
    """

    def __init__(
        self, catalog: DataFrame, phases: Collection[str] = tuple(PHASE_SHIFTS)
    ):
        duration = datediff("end_date", "start_date") + 1
        phase_ranges = explode_rows(
            {
                "phase": phase,
                **{
                    date_col: date_add(date_col, duration * shift)
                    for date_col in ("start_date", "end_date")
                },
            }
            for phase, shift in PHASE_SHIFTS.items()
            if phase in phases
        )
        self._phase_rows = catalog.select(
            "campaign_id", lower("hashtag").alias("word"), phase_ranges
        )
        self._phases = DateRanges(self._phase_rows)

    def days(self) -> Column:
        """Return a predicate that filters a log to the dates needed for the selected phases."""
        return self._phases.covers()

    def _nearby(self, events: DataFrame) -> DataFrame:
        return events.filter(self.days())

    def tagged_posts(self, posts: DataFrame) -> DataFrame:
        """Return the distinct posts published in each phase that contain the hashtag (whole word, case-insensitive)."""
        dated_posts = posts.withColumns(
            {"time": col("published_at"), "event_date": utc_date("published_at")}
        )
        words = self._nearby(dated_posts).withColumn(
            "word", explode(array_distinct(split(lower("body"), r"\s+")))
        )
        matches = self._phases.match(words.filter(col("word") != ""), on=["word"])
        return matches.select(*PHASE_KEYS, "post_id", "author_id").distinct()

    def post_days(self, feed: DataFrame) -> DataFrame:
        """Count views and likes per day and post for the dates around the campaigns."""
        return engagement.post_days(self._nearby(feed))

    def top_posts(
        self, post_days: DataFrame, tagged_posts: DataFrame, top_n: int = 3
    ) -> DataFrame:
        """Return each campaign's top entries by likes received during it, breaking ties by lowest post ID."""
        is_during = col("phase") == "during"
        campaign_days = self._phases.match(post_days).filter(is_during)
        post_totals = campaign_days.groupBy("campaign_id", "post_id").agg(
            *totals("views", "likes")
        )
        entries = (
            tagged_posts.filter(is_during)
            .join(post_totals, ["campaign_id", "post_id"], "left")
            .fillna(0, ["views", "likes"])
        )
        # Spark applies the top-N limit within each task before this window's shuffle.
        rank = row_number().over(
            Window.partitionBy("campaign_id").orderBy(desc("likes"), "post_id")
        )
        ranked = entries.select(
            "campaign_id", rank.alias("place"), "post_id", "author_id", "likes", "views"
        )
        return ranked.filter(col("place") <= top_n)

    def participant_activity(
        self, feed: DataFrame, tagged_posts: DataFrame
    ) -> DataFrame:
        """Aggregate feed activity per phase for campaign participants and non-participants."""
        participants = (
            tagged_posts.filter(col("phase") == "during")
            .select(
                "campaign_id",
                col("author_id").alias("user_id"),
                lit(True).alias("entered"),
            )
            .distinct()
        )
        user_totals = (
            self._phases.match(self._nearby(feed))
            .groupBy(*PHASE_KEYS, "user_id")
            .agg(*views_and_likes())
        )
        return (
            user_totals.join(participants, ["campaign_id", "user_id"], "left")
            .groupBy(*PHASE_KEYS, col("entered").isNotNull().alias("is_participant"))
            .agg(count("*").alias("users"), *totals("views", "likes"))
            .withColumns({"views_per_user": col("views") / col("users"), "ctr": ctr()})
        )

    def daily_series(self, feed: DataFrame, post_days: DataFrame) -> DataFrame:
        """Compute DAU, engagement and newly reached users per phase and day with feed activity."""
        visits = self._phases.match(
            engagement.daily_user_engagement(self._nearby(feed))
        )
        first_visit = F.min("event_date").over(
            Window.partitionBy("user_id", *PHASE_KEYS)
        )
        daily_metrics = (
            visits.withColumn("is_first", col("event_date") == first_visit)
            .groupBy(*PHASE_KEYS, "event_date")
            .agg(
                count("*").alias("dau"),
                count_if("is_first").alias("newly_reached"),
                *totals("views", "likes"),
            )
        )
        return daily_metrics.join(
            engagement.likes_per_post(post_days).drop("likes"), "event_date"
        )

    def comparison(self, daily_series: DataFrame, tagged_posts: DataFrame) -> DataFrame:
        """Compute mean daily engagement, total reach and participants per phase, including phases with no activity."""
        metrics = daily_series.groupBy(*PHASE_KEYS).agg(
            count("*").alias("active_days"),
            *[
                avg(name).alias(f"avg_{name}")
                for name in ("dau", "views", "likes", "likes_per_post")
            ],
            F.sum("newly_reached").alias("reach"),
        )
        authors = tagged_posts.groupBy(*PHASE_KEYS).agg(
            count_distinct("author_id").alias("participants")
        )
        phases = (
            self._phase_rows.select(*PHASE_KEYS)
            .join(metrics, PHASE_KEYS, "left")
            .join(authors, PHASE_KEYS, "left")
        )
        return phases.fillna(0, ["active_days", "reach", "participants"])
