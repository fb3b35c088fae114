"""Two-sample significance tests, run for any number of groups at once.

The input has one row per observation: the group keys, a ``value``, and the flags ``is_control`` and
``is_test``. Null values are skipped. An undefined statistic is null and never leads to a rejection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.functions.distributions import normal_two_sided, student_two_sided
from feedgauge.operators.ranking import add_cumulative_weights

ALPHA = 0.05
SIDES = ("control", "test")
SAMPLE_COLUMNS = ("n_control", "n_test", "mean_control", "mean_test")

_ROUNDING_ERROR = 1e-15


def zero_variance_if_constant(
    variance: Column, min_value: Column, max_value: Column
) -> Column:
    """Return ``variance``, or exactly 0 for a constant sample to suppress floating-point error."""
    return when(
        max_value - min_value > _ROUNDING_ERROR * F.abs(max_value), variance
    ).otherwise(0.0)


def _with_significance(results: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return results.withColumn("p_value", p_value).withColumn(
        "reject", (col("p_value") < alpha).eqNullSafe(True)
    )


def welch_from_moments(
    moments: DataFrame, by: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's test from one row per sample with its arm flags, size ``n``, ``mean`` and sample ``variance``."""
    arm_stats = moments.groupBy(*by).agg(
        *[
            F.max(when(col(f"is_{arm}"), col(name))).alias(f"{name}_{arm}")
            for name in ("n", "mean", "variance")
            for arm in SIDES
        ]
    )
    return _compute_welch_test(arm_stats.fillna(0, ["n_control", "n_test"]), by, alpha)


def welch(
    observations: DataFrame, by: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's two-sided t-test of control minus test in a single aggregation."""
    moments = []
    for arm in SIDES:
        value = when(col(f"is_{arm}"), col("value"))
        moments += [
            count(value).alias(f"n_{arm}"),
            avg(value).alias(f"mean_{arm}"),
            zero_variance_if_constant(
                var_samp(value), F.min(value), F.max(value)
            ).alias(f"variance_{arm}"),
        ]
    return _compute_welch_test(observations.groupBy(*by).agg(*moments), by, alpha)


def _compute_welch_test(
    arm_stats: DataFrame, by: Sequence[str], alpha: float
) -> DataFrame:
    n_control = col("n_control")
    n_test = col("n_test")
    se2_ctrl = when(n_control > 1, col("variance_control") / n_control)
    se2_test = when(n_test > 1, col("variance_test") / n_test)
    t = try_divide(col("mean_control") - col("mean_test"), sqrt(se2_ctrl + se2_test))
    dof = try_divide(
        (se2_ctrl + se2_test) ** 2,
        try_divide(se2_ctrl**2, n_control - 1) + try_divide(se2_test**2, n_test - 1),
    )
    results = arm_stats.select(*by, *SAMPLE_COLUMNS, t.alias("t"), dof.alias("df"))
    return _with_significance(results, student_two_sided(col("t"), col("df")), alpha)


def mann_whitney(
    observations: DataFrame, by: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run the two-sided Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    ``u`` counts the pairs in which the control value is larger, with ties counted as half. It is computed
    from cumulative counts per distinct value, so neither pairs nor per-user ranks are materialized.
    """
    value_counts = (
        observations.filter(col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(*[count_if(f"is_{arm}").alias(arm) for arm in SIDES])
    )
    tie_count = (col("control") + col("test")).cast("double")
    sums = (
        add_cumulative_weights(value_counts, by, "value", "test")
        .groupBy(*by)
        .agg(
            *[F.sum(arm).alias(f"n_{arm}") for arm in SIDES],
            *[
                try_divide(F.sum(col(arm) * col("value")), F.sum(arm)).alias(
                    f"mean_{arm}"
                )
                for arm in SIDES
            ],
            F.sum(col("control") * (col("weight_below") + col("test") / 2)).alias(
                "wins"
            ),
            F.sum(tie_count**3 - tie_count).alias("tie_term"),
            count_if(tie_count > 0).alias("distinct_values"),
        )
    )
    n_pairs = col("n_control").cast("double") * col("n_test")
    n_total = (col("n_control") + col("n_test")).cast("double")
    variance = (
        n_pairs / 12 * (n_total + 1 - try_divide("tie_term", n_total * (n_total - 1)))
    )
    z = try_divide(F.abs(col("wins") - n_pairs / 2) - 0.5, sqrt(variance))
    results = sums.select(
        *by,
        *SAMPLE_COLUMNS,
        when(n_pairs > 0, col("wins")).alias("u"),
        when(col("distinct_values") > 1, z).alias("z"),
    )
    return _with_significance(results, normal_two_sided(col("z")), alpha)


def compare_methods(
    observations: DataFrame,
    by: Sequence[str],
    test_specs: Sequence[Mapping[str, str]],
    alpha: float = ALPHA,
) -> DataFrame:
    """Union Welch and Mann-Whitney results. Each spec names a ``method`` and a value of the ``metric`` column."""

    def run_test(
        test_fn: Callable[..., DataFrame], method: str, statistic_col: str
    ) -> DataFrame:
        metrics = [spec["metric"] for spec in test_specs if spec["method"] == method]
        results = test_fn(
            observations.filter(col("metric").isin(metrics)), [*by, "metric"], alpha
        )
        labelled = results.withColumns(
            {"method": lit(method), "statistic": col(statistic_col)}
        )
        return labelled.select(
            *by, "method", "metric", *SAMPLE_COLUMNS, "statistic", "p_value", "reject"
        )

    return run_test(welch, "welch", "t").unionByName(
        run_test(mann_whitney, "mann_whitney", "u")
    )
