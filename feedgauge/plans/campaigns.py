"""Jobs that evaluate hashtag campaigns."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from feedgauge.functions.dates import between_days
from feedgauge.functions.events import views_and_likes
from feedgauge.operators import uplift
from feedgauge.operators.campaigns import PHASE_SHIFTS, Campaigns
from feedgauge.operators.ranking import top
from feedgauge.plans.defaults import CAMPAIGN_START, ENTRIES_END
from feedgauge.session import materialize, resolve_output_dir, run_concurrently
from feedgauge.sources.sinks import materialize_table
from feedgauge.sources.tables import CAMPAIGNS, FEED, POSTS


def _read_inputs(
    spark: SparkSession, data_dir: str, phases: Collection[str] = tuple(PHASE_SHIFTS)
) -> tuple[Campaigns, DataFrame, DataFrame]:
    campaigns = Campaigns(CAMPAIGNS.read(spark, data_dir), phases)
    feed = FEED.read(spark, data_dir, campaigns.days())
    return campaigns, feed, campaigns.tagged_posts(POSTS.read(spark, data_dir))


def campaign_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare engagement, reach and participants before, during and after each campaign.

    Writes the tagged posts, daily series, top three posts by likes and comparison tables. Returns the comparison.
    """
    output = resolve_output_dir(spark, output, "campaigns")
    campaigns, feed, posts = _read_inputs(spark, data_dir)
    tagged_posts, post_days = run_concurrently(
        spark,
        lambda: materialize_table(posts, output, "tagged_posts"),
        lambda: materialize(campaigns.post_days(feed)),
    )

    def build_comparison() -> DataFrame:
        daily_series = materialize_table(
            campaigns.daily_series(feed, post_days), output, "daily_series"
        )
        return materialize_table(
            campaigns.comparison(daily_series, tagged_posts), output, "comparison"
        )

    comparison, _ = run_concurrently(
        spark,
        build_comparison,
        lambda: materialize_table(
            campaigns.top_posts(post_days, tagged_posts), output, "top_posts"
        ),
    )
    return comparison


def campaign_top_posts(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` tagged posts of each campaign, ranked by likes."""
    campaigns, feed, tagged_posts = _read_inputs(spark, data_dir, ["during"])
    return campaigns.top_posts(campaigns.post_days(feed), tagged_posts, limit)


def most_liked_posts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CAMPAIGN_START,
    last_day: date = ENTRIES_END,
    limit: int = 3,
) -> DataFrame:
    """Return the most liked posts in a date range, tagged or not, as a baseline for a campaign's top posts."""
    feed = FEED.read(spark, data_dir, between_days(first_day, last_day)).dropna(
        subset=["post_id"]
    )
    return top(
        feed.groupBy("post_id").agg(*views_and_likes()),
        [desc("likes"), asc("post_id")],
        limit,
    )


def campaign_participant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed activity of participants and non-participants before, during and after each campaign."""
    campaigns, feed, tagged_posts = _read_inputs(spark, data_dir)
    return campaigns.participant_activity(feed, tagged_posts)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's uplift by comparing actuals with a forecast trained on pre-campaign data."""
    return uplift.estimate_campaign_uplift(
        FEED.read(spark, data_dir), CAMPAIGNS.read(spark, data_dir)
    )
