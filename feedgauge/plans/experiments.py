"""A/B test analysis jobs: a detailed report for one experiment, and batch analyses of all experiments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedgauge.functions.columns import explode_rows
from feedgauge.operators import (
    bootstrap,
    diagnostics,
    experiments,
    ranking,
    significance,
)
from feedgauge.operators.experiments import GROUP, Experiments, observations
from feedgauge.operators.histograms import histogram
from feedgauge.operators.significance import ALPHA
from feedgauge.plans.defaults import AB_END, AB_START, CONTROL_GROUP, SEED, TEST_GROUP
from feedgauge.session import materialize, resolve_output_dir, run_concurrently
from feedgauge.sources.sinks import materialize_table
from feedgauge.sources.tables import EXPERIMENTS, FEED

_USER_METRICS = ("ctr", "likes", "views")
_SIDE_FLAGS = ("is_control", "is_test")
_BUCKET_TESTS = [
    {"method": "welch", "metric": "bucket_ctr"},
    {"method": "mann_whitney", "metric": "bucket_ctr"},
    {"method": "mann_whitney", "metric": "ctr9"},
]
_REPORT_TESTS = [
    {"method": "welch", "metric": "ctr"},
    {"method": "welch", "metric": "smoothed_ctr"},
    {"method": "mann_whitney", "metric": "ctr"},
    *_BUCKET_TESTS,
]


def _read_experiment_units(
    spark: SparkSession, data_dir: str
) -> tuple[Experiments, DataFrame]:
    catalog = Experiments(EXPERIMENTS.read(spark, data_dir))
    return catalog, catalog.units(FEED.read(spark, data_dir, catalog.days()))


def _read_assigned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Experiments(EXPERIMENTS.read(spark, data_dir))
    return catalog.assign(FEED.read(spark, data_dir, catalog.days()))


def ab_test_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AB_START,
    last_day: date = AB_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    output: str | None = None,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate one experiment with Welch and Mann-Whitney tests on raw, smoothed and bucketed CTR.

    Reads the feed log once. Writes the ``users``, ``buckets``, ``groups``, ``histogram``,
    ``bootstrap_differences`` and ``tests`` tables, and returns ``tests``.
    """
    output = resolve_output_dir(spark, output, "ab-test")
    experiment = Experiments.single(
        spark, first_day, last_day, control_group, test_group
    )
    units = materialize(experiment.units(FEED.read(spark, data_dir, experiment.days())))

    def run_significance_tests() -> DataFrame:
        users, buckets = run_concurrently(
            spark,
            lambda: materialize_table(
                experiments.smooth_ctr(experiment, units), output, "users"
            ),
            lambda: materialize_table(
                experiments.bucket_metrics(units), output, "buckets"
            ),
        )
        per_user = observations(
            users.withColumnRenamed("smoothed_control", "smoothed_ctr"),
            ["ctr", "smoothed_ctr"],
        )
        metric_values = per_user.union(observations(buckets, ["bucket_ctr", "ctr9"]))
        results = significance.compare_methods(
            metric_values, ["experiment_id"], _REPORT_TESTS
        )
        return materialize_table(
            experiment.complete(results, _REPORT_TESTS).drop("experiment_id"),
            output,
            "tests",
        )

    def run_bootstrap() -> DataFrame:
        differences = bootstrap.replicate_differences(
            bootstrap.replicate_ctr(units, replicates, seed)
        )
        return materialize_table(differences, output, "bootstrap_differences")

    test_results, *_ = run_concurrently(
        spark,
        run_significance_tests,
        run_bootstrap,
        lambda: materialize_table(experiments.group_summary(units), output, "groups"),
        lambda: materialize_table(
            experiments.shared_histogram(experiment, units, "ctr"), output, "histogram"
        ),
    )
    return test_results


def user_ctr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return views, likes and CTR per user and group, partitioned by experiment."""
    _, units = _read_experiment_units(spark, data_dir)
    return materialize_table(
        units.drop(*_SIDE_FLAGS),
        resolve_output_dir(spark, output, "experiments"),
        "user_ctr",
        ["experiment_id"],
    )


def experiment_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group: size, global CTR, user CTR mean and variance, and the number of users in both groups."""
    _, units = _read_experiment_units(spark, data_dir)
    return experiments.group_summary(units)


def ctr_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute a user CTR histogram per group, with equal-width bins shared by both groups of an experiment."""
    catalog, units = _read_experiment_units(spark, data_dir)
    return experiments.shared_histogram(catalog, units, "ctr", bins)


def ctr_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute exact quantiles of user CTR and user views per group, without interpolation."""
    _, units = _read_experiment_units(spark, data_dir)
    return ranking.compute_exact_quantiles(
        observations(units, ["ctr", "views"]), [*GROUP, "metric"], "value", percentiles
    )


def ctr_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by CTR within each experiment, assigning the average rank to ties."""
    _, units = _read_experiment_units(spark, data_dir)
    ranked = ranking.add_midranks(
        units.select(*GROUP, "user_id", "ctr"), ["experiment_id"], "ctr"
    )
    return ranked.withColumnRenamed("ties", "tied_users")


def smoothed_ctr(spark: SparkSession, data_dir: str, strength: float = 5) -> DataFrame:
    """Shrink user CTR towards a global CTR to reduce noise for users with few views."""
    catalog, units = _read_experiment_units(spark, data_dir)
    return experiments.smooth_ctr(catalog, materialize(units), strength).drop(
        *_SIDE_FLAGS
    )


def smoothed_ctr_histogram(
    spark: SparkSession, data_dir: str, strength: float = 5, bins: int = 50
) -> DataFrame:
    """Compute a smoothed user CTR histogram per group. Smoothing removes spikes caused by users with few views."""
    catalog, units = _read_experiment_units(spark, data_dir)
    smoothed = experiments.smooth_ctr(catalog, materialize(units), strength)
    return experiments.shared_histogram(catalog, smoothed, "smoothed_own", bins)


def bucket_metrics(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Hash each group's users into buckets and compute the CTR and 90th-percentile user CTR per bucket."""
    _, units = _read_experiment_units(spark, data_dir)
    return experiments.bucket_metrics(units, buckets).drop(*_SIDE_FLAGS)


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Generate Poisson bootstrap replicates of each group's global CTR."""
    _, units = _read_experiment_units(spark, data_dir)
    return bootstrap.replicate_ctr(units, replicates, seed).drop(*_SIDE_FLAGS)


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each experiment's 95% bootstrap confidence interval for test minus control global CTR."""
    _, units = _read_experiment_units(spark, data_dir)
    return bootstrap.difference_interval(units, replicates, seed)


def _test_user_metrics(
    spark: SparkSession, data_dir: str, test_fn: Callable[..., DataFrame], alpha: float
) -> DataFrame:
    catalog, units = _read_experiment_units(spark, data_dir)
    test_results = test_fn(
        observations(units, _USER_METRICS), ["experiment_id", "metric"], alpha
    )
    return catalog.complete(
        test_results, [{"metric": metric} for metric in _USER_METRICS]
    )


def welch_ttest(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Run Welch's t-test on user CTR, likes and views for every experiment."""
    return _test_user_metrics(spark, data_dir, significance.welch, alpha)


def mann_whitney(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR, likes and views for every experiment."""
    return _test_user_metrics(spark, data_dir, significance.mann_whitney, alpha).drop(
        "mean_control", "mean_test"
    )


def smoothed_ctr_test(
    spark: SparkSession, data_dir: str, strength: float = 5, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on smoothed user CTR for two priors: the own-group CTR and the control-group CTR."""
    catalog, units = _read_experiment_units(spark, data_dir)
    priors = ("own", "control")
    prior_rows = explode_rows(
        {"smoothing": prior, "value": col(f"smoothed_{prior}")} for prior in priors
    )
    smoothed_values = experiments.smooth_ctr(
        catalog, materialize(units), strength
    ).select("*", prior_rows)
    test_results = significance.welch(
        smoothed_values, ["experiment_id", "smoothing"], alpha
    )
    return catalog.complete(test_results, [{"smoothing": prior} for prior in priors])


def bucket_tests(
    spark: SparkSession, data_dir: str, buckets: int = 50, alpha: float = ALPHA
) -> DataFrame:
    """Run bucket-level tests per experiment: Welch on CTR, and Mann-Whitney on CTR and 90th-percentile user CTR."""
    catalog, units = _read_experiment_units(spark, data_dir)
    metric_values = materialize(
        observations(experiments.bucket_metrics(units, buckets), ["bucket_ctr", "ctr9"])
    )
    test_results = significance.compare_methods(
        metric_values, ["experiment_id"], _BUCKET_TESTS, alpha
    )
    return catalog.complete(test_results, _BUCKET_TESTS)


def experiment_segment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on user CTR within each OS, gender, source and country, with no multiple-testing correction."""
    return experiments.segment_tests(_read_assigned_events(spark, data_dir))


def experiment_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each experiment's CTR test on the cumulative data through each day."""
    return experiments.daily_monitor(_read_assigned_events(spark, data_dir))


def experiment_distributions(
    spark: SparkSession, data_dir: str, buckets: int = 50, bucket_bins: int = 10
) -> DataFrame:
    """Compute per-group histograms of user CTR, bucket CTR and bucket 90th-percentile CTR to guide test selection.

    Bucket CTR uses ``bucket_bins`` bins. Bin counts for the other two metrics are derived from the data.
    """
    units = materialize(_read_experiment_units(spark, data_dir)[1])
    per_bucket = observations(
        experiments.bucket_metrics(units, buckets), ["bucket_ctr", "ctr9"]
    )
    bins = when(col("metric") == "bucket_ctr", bucket_bins)
    return histogram(
        observations(units, ["ctr"]).union(per_bucket),
        [*GROUP, "metric"],
        "value",
        bins,
    )


def bootstrap_distributions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
    bins: int = 30,
) -> DataFrame:
    """Compute histograms of both groups' bootstrapped global CTR and their difference, with the observed values.

    Each group uses ``bins`` bins; the difference's bin count is derived from the data. Writes the ``replicates`` table.
    """
    _, units = _read_experiment_units(spark, data_dir)
    output = resolve_output_dir(spark, output, "bootstrap")
    replicate_values = materialize_table(
        bootstrap.replicate_series(units, replicates, seed), output, "replicates"
    )
    series_keys = ["experiment_id", "series"]
    binned = histogram(
        replicate_values,
        [*series_keys, "observed"],
        "value",
        when(col("series") != "difference", bins),
    )
    valid_reps = (
        F.sum("frequency").over(Window.partitionBy(*series_keys)).alias("valid_reps")
    )
    return binned.select(
        *series_keys,
        "bin_no",
        "bin_low",
        "bin_high",
        "frequency",
        valid_reps,
        "observed",
    )


def experiment_validity_check(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Check each experiment for sample ratio mismatch, pre-period CTR imbalance and overlap with other experiments.

    ``split_p`` tests the group sizes against an even split, and ``aa_p`` is a Welch A/A test of user CTR over the seven
    days before the start. ``clashes`` counts the other experiments that share a group and have overlapping dates.
    """
    return diagnostics.check_validity(
        EXPERIMENTS.read(spark, data_dir), FEED.read(spark, data_dir), alpha
    )


def recommender_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommender fatigue metrics per group: repeat views, view concentration and post-experiment churn.

    Views are deduplicated and null post IDs are excluded. ``top_share`` is the view share of the top 1% of posts.
    ``gone_users`` counts users with no feed events in the following week, and is null until that week is complete.
    """
    return diagnostics.fatigue_metrics(
        EXPERIMENTS.read(spark, data_dir), FEED.read(spark, data_dir)
    )
