"""Experiment units and derived metrics: group summaries, smoothed CTR, hash buckets and segment tests.

A *unit* is one user within one arm of one experiment. Arms are assigned per row from ``exp_group``, so a
user seen in both groups is a unit in each, and a row can count towards several overlapping experiments.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from feedgauge.functions.columns import (
    unpivot_dimensions,
    unpivot_metrics,
    explode_rows,
    total,
    totals,
)
from feedgauge.functions.events import ctr, views_and_likes
from feedgauge.functions.hashing import hash_bucket
from feedgauge.operators import significance
from feedgauge.operators.histograms import bin_edges, bin_number
from feedgauge.operators.joins import DateRanges, broadcast_if_within_limit
from feedgauge.operators.ranking import add_cumulative_weights, contains_percentile
from feedgauge.session import materialize

GROUP = ("experiment_id", "exp_group")
ARM_KEYS = (*GROUP, "is_control", "is_test")
SEGMENT_DIMENSIONS = ("os", "gender", "source", "country")


class Experiments:
    """Experiment catalog with join helpers that use its size to choose a join strategy."""

    def __init__(self, catalog: DataFrame):
        self._catalog = catalog
        groups = explode(array_distinct(array("control_group", "test_group")))
        arm_flags = {
            f"is_{arm}": col("exp_group") == col(f"{arm}_group")
            for arm in significance.SIDES
        }
        arms = catalog.withColumn("exp_group", groups).withColumns(arm_flags)
        self._arms = DateRanges(arms.select(*ARM_KEYS, "start_date", "end_date"))

    @classmethod
    def single(
        cls,
        spark: SparkSession,
        start: date,
        end: date,
        control_group: int,
        test_group: int,
    ) -> Experiments:
        """Create a catalog containing one ad hoc experiment with id 0."""
        row = dict(
            experiment_id=0,
            start_date=start,
            end_date=end,
            control_group=control_group,
            test_group=test_group,
        )
        return cls(spark.range(1, numPartitions=1).select(explode_rows([row])))

    def days(self) -> Column:
        """Return a feed filter covering the experiments' date ranges."""
        return self._arms.covers()

    def assign(self, feed: DataFrame) -> DataFrame:
        """Join feed events to experiment arms, returning one row per event and matching arm."""
        return self._arms.match(feed.filter(self.days()), on=["exp_group"])

    def units(self, feed: DataFrame) -> DataFrame:
        """Compute views, likes and CTR per unit."""
        return (
            self.assign(feed)
            .groupBy(*ARM_KEYS, "user_id")
            .agg(*views_and_likes())
            .withColumn("ctr", ctr())
        )

    def with_totals(self, units: DataFrame, *aggregates: Column) -> DataFrame:
        """Join experiment-level aggregates to the units without shuffling a whole experiment into one task."""
        summary = units.groupBy("experiment_id").agg(*aggregates)
        return units.join(
            broadcast_if_within_limit(summary, self._arms.row_bound), "experiment_id"
        )

    def complete(
        self, test_results: DataFrame, labels: Iterable[Mapping[str, str]]
    ) -> DataFrame:
        """Return a test result per experiment and entry in ``labels``, with placeholders where there is no data yet."""
        expected = self._catalog.select("experiment_id", explode_rows(labels))
        return expected.join(test_results, expected.columns, "left").fillna(
            {"n_control": 0, "n_test": 0, "reject": False}
        )


def observations(units: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into ``(metric, value)`` rows for the significance tests."""
    return units.select(*ARM_KEYS, unpivot_metrics(metrics))


def group_summary(units: DataFrame) -> DataFrame:
    """Compute each group's size, totals, user CTR statistics and user overlap with the other group."""
    arms_per_user = count("*").over(Window.partitionBy("experiment_id", "user_id"))
    return (
        units.withColumn("is_shared", arms_per_user > 1)
        .groupBy(*GROUP)
        .agg(
            count("*").alias("users"),
            count("ctr").alias("users_with_views"),
            count_if("is_shared").alias("shared_users"),
            *totals("views", "likes"),
            try_divide(total("likes"), total("views")).alias("global_ctr"),
            avg("ctr").alias("mean_ctr"),
            var_pop("ctr").alias("var_ctr"),
            stddev_samp("ctr").alias("std_ctr"),
        )
    )


def shared_histogram(
    experiments: Experiments, df: DataFrame, value_col: str, bins: int = 100
) -> DataFrame:
    """Count rows per group in equal-width bins of ``value_col`` shared within an experiment, omitting empty bins."""
    value_counts = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*GROUP, value_col).count()
    )
    with_bounds = experiments.with_totals(
        value_counts,
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    bin_spec = col("lowest"), col("highest"), lit(bins)
    bin_counts = with_bounds.groupBy(
        *GROUP, "lowest", "highest", bin_number(col(value_col), *bin_spec)
    ).agg(*totals("count"))
    return bin_counts.select(
        *GROUP, "bin_no", *bin_edges(*bin_spec), col("count").alias("users")
    )


def smooth_ctr(
    experiments: Experiments, units: DataFrame, prior_weight: float = 5
) -> DataFrame:
    """Add smoothed CTR columns, using ``prior_weight`` pseudo-views at a prior CTR.

    The prior is the global CTR of the unit's group for ``smoothed_own``, and of the control for ``smoothed_control``.
    """
    priors = [
        try_divide(
            total("likes", col(f"is_{arm}")), total("views", col(f"is_{arm}"))
        ).alias(f"{arm}_ctr")
        for arm in significance.SIDES
    ]

    def smooth(prior: Column) -> Column:
        return try_divide(
            col("likes") + prior_weight * prior, col("views") + prior_weight
        )

    group_ctr = when(col("is_control"), col("control_ctr")).otherwise(col("test_ctr"))
    return experiments.with_totals(units, *priors).select(
        *units.columns,
        smooth(group_ctr).alias("smoothed_own"),
        smooth(col("control_ctr")).alias("smoothed_control"),
    )


def bucket_metrics(units: DataFrame, num_buckets: int = 50) -> DataFrame:
    """Compute totals, ``bucket_ctr`` and the 90th percentile of user CTR (``ctr9``) per arm and user hash bucket."""
    bucket_keys = [*ARM_KEYS, "bucket_no"]
    ctr_counts = (
        units.withColumn("bucket_no", hash_bucket("user_id", num_buckets))
        .groupBy(*bucket_keys, "ctr")
        .agg(
            count("*").alias("users"),
            count("ctr").alias("viewers"),
            *totals("views", "likes"),
        )
    )
    return (
        add_cumulative_weights(ctr_counts, bucket_keys, "ctr", "viewers")
        .groupBy(*bucket_keys)
        .agg(
            *totals("users", "views", "likes"),
            try_divide(total("likes"), total("views")).alias("bucket_ctr"),
            F.max(when(contains_percentile(90, "viewers"), col("ctr"))).alias("ctr9"),
        )
    )


def segment_tests(
    assigned_events: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Run Welch's t-test on user CTR for each dimension value, using the output of :meth:`Experiments.assign`."""
    segment_keys = ["dimension", "dimension_value"]
    profiles = assigned_events.groupBy(*ARM_KEYS, "user_id", *dimensions).agg(
        *views_and_likes()
    )
    # Repartition by user before unpivoting to avoid shuffling the expanded rows.
    user_totals = (
        profiles.repartition("experiment_id", "user_id")
        .select("*", unpivot_dimensions(dimensions))
        .groupBy(*ARM_KEYS, "user_id", *segment_keys)
        .agg(*totals("views", "likes"))
    )
    return significance.welch(
        user_totals.withColumn("value", ctr()), ["experiment_id", *segment_keys]
    )


def daily_monitor(assigned_events: DataFrame) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR as of each day on which an experiment has data.

    A user's cumulative CTR is constant between active days. Users are aggregated by these validity
    intervals first, so only the aggregates are exploded by date rather than the user-level rows.
    """
    user_window = Window.partitionBy(*GROUP, "user_id").orderBy("event_date")
    cumulative_ctr = (
        assigned_events.groupBy(*ARM_KEYS, "user_id", "event_date")
        .agg(*views_and_likes())
        .select(
            *ARM_KEYS,
            "event_date",
            date_sub(lead("event_date").over(user_window), 1).alias("until"),
            try_divide(
                F.sum("likes").over(user_window), F.sum("views").over(user_window)
            ).alias("ctr"),
        )
    )
    interval_stats = cumulative_ctr.groupBy(*ARM_KEYS, "event_date", "until").agg(
        count("ctr").alias("n"),
        F.sum("ctr").alias("sum"),
        F.sum(col("ctr") * col("ctr")).alias("squares"),
        F.min("ctr").alias("lowest"),
        F.max("ctr").alias("highest"),
    )
    # The collected set is bounded by the number of days in one experiment.
    dates = collect_set("event_date").over(Window.partitionBy("experiment_id"))
    interval_dates = F.filter(
        "dates", lambda day: day.between(col("event_date"), coalesce("until", day))
    )
    sample_size = F.sum("n")
    variance = try_divide(
        F.sum("squares") - try_divide(F.sum("sum") ** 2, sample_size), sample_size - 1
    )
    moments = (
        interval_stats.withColumn("dates", dates)
        .withColumn("through_date", explode(interval_dates))
        .groupBy(*ARM_KEYS, "through_date")
        .agg(
            sample_size.alias("n"),
            try_divide(F.sum("sum"), sample_size).alias("mean"),
            significance.zero_variance_if_constant(
                F.abs(variance), F.min("lowest"), F.max("highest")
            ).alias("variance"),
        )
    )
    return significance.welch_from_moments(moments, ["experiment_id", "through_date"])
