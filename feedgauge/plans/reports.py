"""Daily feed and app reports and their underlying metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, try_divide, when

from feedgauge.functions import messages
from feedgauge.functions.columns import unpivot_metrics
from feedgauge.functions.dates import between_days, trailing_days
from feedgauge.operators import audience, engagement, funnels
from feedgauge.operators.events import app_events, aggregate_counts
from feedgauge.plans.defaults import RUN_DATE
from feedgauge.session import materialize, resolve_output_dir, run_concurrently
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.tables import FEED, read_logs

REPORT_DAYS = 7


def feed_kpis(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Compute DAU, views, likes and CTR (as a percentage) for the days before ``run_date``."""
    return engagement.feed_kpis(
        FEED.read(spark, data_dir, trailing_days(run_date, days))
    )


def _with_digest(kpis_df: DataFrame) -> DataFrame:
    is_latest_date = col("event_date") == kpis_df.select(F.max("event_date")).scalar()
    return kpis_df.withColumn("message", when(is_latest_date, messages.feed_digest()))


def feed_digest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview the feed report message without posting it."""
    return (
        _with_digest(materialize(feed_kpis(spark, data_dir, run_date)))
        .select("event_date", "message")
        .dropna()
    )


def feed_digest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the digest for every date in the log, including late-arriving rows received so far."""
    kpis_df = engagement.feed_kpis(FEED.read(spark, data_dir))
    return kpis_df.select("event_date", messages.feed_digest().alias("message"))


def feed_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    outbox: str | None = None,
) -> DataFrame:
    """Post the latest day's feed KPIs to the outbox once per run date, attaching the week's chart data.

    Returns the week's daily KPIs, with the digest message on the latest date.
    """
    report_outbox = Outbox(spark, resolve_output_dir(spark, outbox, "outbox"))
    report_df = _with_digest(
        report_outbox.attach(
            "feed_kpis", run_date, feed_kpis(spark, data_dir, run_date)
        )
    )
    report_outbox.post_report("feed", run_date, report_df.dropna(subset=["message"]))
    return report_df.orderBy("event_date")


def _build_report_section(
    name: str,
    df: DataFrame,
    metrics: Sequence[str],
    period: Column | None = None,
    segment: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(name).alias("section"),
        lit(period).cast("date").alias("period"),
        lit(segment).cast("string").alias("segment"),
        unpivot_metrics(metrics),
    )


def app_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    outbox: str | None = None,
) -> DataFrame:
    """Post the app's audience counts once per run date, attaching MAU and last week's OS and source funnels.

    Returns all report metrics in long format, one value per row.
    """
    report_outbox = Outbox(spark, resolve_output_dir(spark, outbox, "outbox"))
    events_df = app_events(*read_logs(spark, data_dir))

    def publish_audience_sections() -> DataFrame:
        user_months_df = materialize(
            aggregate_counts(
                events_df, "user_id", trunc("event_date", "month").alias("event_date")
            )
        )
        overlap_df = materialize(audience.overlap(user_months_df))
        report_outbox.post_report(
            "app",
            run_date,
            overlap_df.withColumn("message", messages.audience_digest()),
        )
        mau_df = report_outbox.attach(
            "mau_by_service", run_date, audience.monthly_users(user_months_df)
        )
        metrics = ["feed_only", "message_only", "both", "feed_users", "all_users"]
        return _build_report_section(
            "audience", overlap_df.withColumnRenamed("both_services", "both"), metrics
        ).union(
            _build_report_section(
                "mau", mau_df, ["users_act", "users_mess"], col("month")
            )
        )

    def publish_funnel_section(segment: str) -> DataFrame:
        funnel_df = engagement.funnel(
            events_df.filter(trailing_days(run_date, REPORT_DAYS)), [segment]
        )
        attachment_df = report_outbox.attach(
            f"funnel_by_{segment}", run_date, funnel_df
        )
        metrics = ["views", "likes", "count_letter", "ctr", "cr"]
        return _build_report_section(
            segment, attachment_df, metrics, col("event_date"), col(segment)
        )

    sections = run_concurrently(
        spark,
        publish_audience_sections,
        partial(publish_funnel_section, "os"),
        partial(publish_funnel_section, "source"),
    )
    return reduce(DataFrame.union, sections)


def audience_overlap(
    spark: SparkSession, data_dir: str, last_day: date | None = None
) -> DataFrame:
    """Count users of each service, only one, both and either, through ``last_day`` or over all time."""
    return audience.overlap(
        app_events(*read_logs(spark, data_dir, between_days(None, last_day)))
    )


def audience_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the app report message without posting it."""
    return audience_overlap(spark, data_dir).select(
        messages.audience_digest().alias("message")
    )


def audience_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time user count and the shares of feed-only users and messenger users."""
    return audience_overlap(spark, data_dir).select(
        col("all_users").alias("total_users"),
        try_divide("feed_only", "all_users").alias("feed_only_share"),
        try_divide("message_users", "all_users").alias("messenger_share"),
    )


def mau_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users of the feed and the messenger."""
    return audience.monthly_users(app_events(*read_logs(spark, data_dir)))


def funnel_by_os(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Compute the view-like-message funnel by OS for the days before ``run_date``."""
    return engagement.funnel(
        app_events(*read_logs(spark, data_dir, trailing_days(run_date, days))), ["os"]
    )


def funnel_by_source(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Compute the view-like-message funnel by traffic source for the days before ``run_date``."""
    return engagement.funnel(
        app_events(*read_logs(spark, data_dir, trailing_days(run_date, days))),
        ["source"],
    )


def funnel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily view-like-message funnel for each combination of OS and traffic source."""
    return engagement.funnel(app_events(*read_logs(spark, data_dir)), ["os", "source"])


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users who view, then like, then send a message, by the OS and source of their first view.

    Each step is the user's earliest matching event at or after the previous step. Durations are median seconds.
    """
    return funnels.ordered_funnel(*read_logs(spark, data_dir), ["os", "source"])


def likes_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily engagement as likes per distinct viewed post."""
    return engagement.likes_per_post(engagement.post_days(FEED.read(spark, data_dir)))
