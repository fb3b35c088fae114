"""Poisson bootstrap of global CTR. Resampling is by user, since a user's views are not independent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, try_divide

from feedgauge.functions.columns import explode_rows, total
from feedgauge.operators.experiments import ARM_KEYS
from feedgauge.operators.resampling import compute_poisson_sums
from feedgauge.session import materialize

REPLICATES = 2000


def _frequency_table(units: DataFrame) -> DataFrame:
    return units.groupBy(*ARM_KEYS, "views", "likes").agg(count("*").alias("weight"))


def _resample_frequencies(
    frequencies: DataFrame, num_replicates: int, seed: int
) -> DataFrame:
    features = {
        "total_weight": lit(1),
        "weighted_views": col("views"),
        "weighted_likes": col("likes"),
    }
    sums = compute_poisson_sums(frequencies, ARM_KEYS, features, num_replicates, seed)
    counts = sums.withColumns({name: col(name).cast("long") for name in features})
    return counts.withColumn(
        "global_ctr", try_divide("weighted_likes", "weighted_views")
    )


def _global_ctrs(likes: Column | str, views: Column | str) -> dict[str, Column]:
    arm_filters = {arm: col(f"is_{arm}") for arm in ("control", "test")}
    ctrs = {
        arm: try_divide(total(likes, in_arm), total(views, in_arm))
        for arm, in_arm in arm_filters.items()
    }
    return ctrs | {"difference": ctrs["test"] - ctrs["control"]}


def _ctr_difference(likes: Column | str, views: Column | str) -> Column:
    return _global_ctrs(likes, views)["difference"]


def replicate_ctr(units: DataFrame, num_replicates: int, seed: int) -> DataFrame:
    """Compute weighted user, view and like counts and ``global_ctr`` per arm and replicate."""
    return _resample_frequencies(_frequency_table(units), num_replicates, seed)


def replicate_differences(replicates: DataFrame) -> DataFrame:
    """Compute test minus control global CTR per experiment and replicate; null if either arm has no views."""
    return replicates.groupBy("experiment_id", "rep").agg(
        _ctr_difference("weighted_likes", "weighted_views").alias("difference")
    )


def replicate_series(units: DataFrame, num_replicates: int, seed: int) -> DataFrame:
    """Return each replicate's control and test global CTR and their difference in long format, as ``value``.

    Each ``series`` includes its ``observed`` value. Only experiments with views in both arms are returned.
    """

    def unpivot_ctrs(
        grouped: GroupedData, likes: Column | str, views: Column | str, value_col: str
    ) -> DataFrame:
        ctrs = _global_ctrs(likes, views)
        wide = grouped.agg(*[value.alias(series) for series, value in ctrs.items()])
        return wide.select(
            "*",
            explode_rows({"series": series, value_col: col(series)} for series in ctrs),
        )

    frequencies = materialize(_frequency_table(units))
    weight = col("weight")
    observed = unpivot_ctrs(
        frequencies.groupBy("experiment_id"),
        col("likes") * weight,
        col("views") * weight,
        "observed",
    )
    resampled = _resample_frequencies(frequencies, num_replicates, seed).groupBy(
        "experiment_id", "rep"
    )
    replicates = unpivot_ctrs(resampled, "weighted_likes", "weighted_views", "value")
    valid_observed = observed.dropna(subset=["difference"]).select(
        "experiment_id", "series", "observed"
    )
    return replicates.join(valid_observed, ["experiment_id", "series"]).select(
        *valid_observed.columns, "rep", "value"
    )


def difference_interval(
    units: DataFrame, num_replicates: int, seed: int, confidence: float = 0.95
) -> DataFrame:
    """Compute the observed CTR difference and its percentile interval for experiments with views in both arms."""
    frequencies = materialize(_frequency_table(units))
    observed = frequencies.groupBy("experiment_id").agg(
        _ctr_difference(
            col("likes") * col("weight"), col("views") * col("weight")
        ).alias("observed_diff")
    )
    tail_probability = (1 - confidence) / 2
    intervals = (
        replicate_differences(_resample_frequencies(frequencies, num_replicates, seed))
        .groupBy("experiment_id")
        .agg(
            count("difference").alias("valid_reps"),
            F.min("difference").alias("min_diff"),
            percentile("difference", tail_probability).alias("ci_low"),
            percentile("difference", 1 - tail_probability).alias("ci_high"),
            F.max("difference").alias("max_diff"),
        )
    )
    excludes_zero = ((col("ci_low") > 0) | (col("ci_high") < 0)).eqNullSafe(True)
    return (
        observed.dropna()
        .join(intervals, "experiment_id")
        .withColumn("excludes_zero", excludes_zero)
    )
