"""Power analysis and sample size jobs, based on users from a baseline week with no active treatment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.columns import totals
from feedgauge.functions.dates import between_days
from feedgauge.operators import engagement, power
from feedgauge.plans.defaults import AA_END, AA_START, SEED
from feedgauge.session import materialize, resolve_output_dir, run_concurrently
from feedgauge.sources.sinks import materialize_table
from feedgauge.sources.tables import FEED


class Scenario(NamedTuple):
    """An experiment design: enrollment weeks, the effect's view threshold, and whether to test only affected users."""

    scenario: str
    weeks: int
    threshold: int | None
    triggered: bool = False


SCENARIOS = (
    Scenario("aa", 1, None),
    Scenario("heavy", 1, 50),
    Scenario("broad", 1, 30),
    Scenario("longer", 2, 30),
    Scenario("triggered", 2, 30, triggered=True),
)


def _read_user_pool(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    return power.build_user_pool(
        FEED.read(spark, data_dir, between_days(first_day, last_day))
    )


def _get_end_dates(first_day: date, durations: Iterable[int]) -> list[date]:
    return [first_day + timedelta(weeks=weeks, days=-1) for weeks in durations]


def sample_size_study(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    scenarios: Sequence[Scenario] = SCENARIOS,
    replicates: int = power.REPLICATES,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Estimate the false-positive rate and the power of planned experiments by resampling real users.

    The log is read once. Writes ``views_distribution``, ``ctr_distribution`` and the returned ``scenarios``.
    """
    output = resolve_output_dir(spark, output, "sample-size")
    end_dates = _get_end_dates(first_day, (scenario.weeks for scenario in scenarios))
    feed = FEED.read(
        spark, data_dir, between_days(first_day, max(last_day, *end_dates))
    )
    daily_engagement = materialize(engagement.daily_user_engagement(feed))
    baseline = daily_engagement.filter(daily_engagement.event_date <= last_day)
    user_pool = baseline.groupBy("user_id").agg(*totals("views", "likes"))

    def simulate_scenarios() -> DataFrame:
        sizes = power.count_users_per_arm(daily_engagement, end_dates)
        designs = [
            {**scenario._asdict(), "n_per_arm": size}
            for scenario, size in zip(scenarios, sizes)
        ]
        return materialize_table(
            power.estimate_rejection_rates(user_pool, designs, replicates, seed).drop(
                "triggered"
            ),
            output,
            "scenarios",
        )

    results, *_ = run_concurrently(
        spark,
        simulate_scenarios,
        lambda: materialize_table(
            power.views_distribution(user_pool), output, "views_distribution"
        ),
        lambda: materialize_table(
            power.ctr_distribution(baseline), output, "ctr_distribution"
        ),
    )
    return results


def views_distribution(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
) -> DataFrame:
    """Return the distribution of views per user."""
    return power.views_distribution(
        _read_user_pool(spark, data_dir, first_day, last_day)
    )


def ctr_distribution(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
) -> DataFrame:
    """Return the distribution of daily user CTR, in bins of width 0.01."""
    feed = FEED.read(spark, data_dir, between_days(first_day, last_day))
    return power.ctr_distribution(engagement.daily_user_engagement(feed))


def available_sample(
    spark: SparkSession, data_dir: str, first_day: date = AA_START
) -> DataFrame:
    """Count the users available per arm for every possible duration of an experiment starting on ``first_day``."""
    return power.count_cumulative_users(
        FEED.read(spark, data_dir, between_days(first_day, None)), first_day
    )


def resample_units(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    replicates: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Draw reproducible two-arm samples of real users, with replacement."""
    return power.resample(
        _read_user_pool(spark, data_dir, first_day, last_day), replicates, seed
    )


def inject_effect(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    threshold: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Simulate a new recommender's treatment effect as extra views and likes for each real user."""
    return power.inject_effect(
        _read_user_pool(spark, data_dir, first_day, last_day), threshold, seed
    )


def aa_false_positive_rate(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    replicates: int = power.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the false-positive rate of Welch's t-test for each metric using simulated A/A tests."""
    return power.estimate_false_positive_rates(
        _read_user_pool(spark, data_dir, first_day, last_day), replicates, seed
    )


def power_by_duration(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    durations: Sequence[int] = (1, 2, 4, 8),
    threshold: int = 30,
    triggered: bool = False,
    replicates: int = power.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate power for each duration in weeks, sizing the arms from the users observed in that period."""
    end_dates = _get_end_dates(first_day, durations)
    sizes = power.count_users_per_arm(
        FEED.read(spark, data_dir, between_days(first_day, max(end_dates))), end_dates
    )
    designs = [
        {
            "weeks": weeks,
            "n_per_arm": size,
            "threshold": threshold,
            "triggered": triggered,
        }
        for weeks, size in zip(durations, sizes)
    ]
    rates = power.estimate_rejection_rates(
        _read_user_pool(spark, data_dir, first_day, last_day), designs, replicates, seed
    )
    return rates.withColumnRenamed("rejection_rate", "power")


def triggered_power(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    threshold: int = 30,
    durations: Sequence[int] = (1, 2, 4, 8),
    replicates: int = power.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate power by duration, restricting both arms to users who reach the view threshold."""
    return power_by_duration(
        spark,
        data_dir,
        first_day,
        last_day,
        durations,
        threshold,
        True,
        replicates,
        seed,
    )


def power_curve(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    sizes: Sequence[int] = (5000, 20998, 30591),
    thresholds: Sequence[int] = (10, 30, 50),
    replicates: int = power.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate power per sample size and view threshold, both for all users and for affected users only."""
    designs = [
        {"n_per_arm": size, "threshold": threshold, "triggered": triggered}
        for size in sizes
        for threshold in thresholds
        for triggered in (False, True)
    ]
    rates = power.estimate_rejection_rates(
        _read_user_pool(spark, data_dir, first_day, last_day), designs, replicates, seed
    )
    return rates.withColumnRenamed("rejection_rate", "power")


def required_sample_size(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AA_START,
    last_day: date = AA_END,
    thresholds: Sequence[int] = (30, 50),
) -> DataFrame:
    """Estimate the users per arm needed to detect the expected lift in likes with 80% power at 5% significance."""
    return power.estimate_required_sample_size(
        _read_user_pool(spark, data_dir, first_day, last_day), thresholds
    )
