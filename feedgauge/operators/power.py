"""Power analysis based on a user pool: one row per real user with a week's views and likes.

Resampling real users preserves the correlation between views and likes. The assumed treatment effect
of a better recommender is that users with enough views get one or two extra views, which convert to
likes at the user's own CTR.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
)

from feedgauge.functions.columns import explode_rows, floor_steps
from feedgauge.functions.events import ctr, views_and_likes
from feedgauge.functions.hashing import random_bits, uniform
from feedgauge.operators.ranking import add_row_numbers
from feedgauge.operators.resampling import compute_multinomial_sums
from feedgauge.operators.significance import ALPHA, welch_from_moments
from feedgauge.session import materialize

REPLICATES = 1000
TARGET_POWER = 0.8

# Probabilities that an affected user gets exactly one and exactly two extra views.
ONE_MORE_VIEW, TWO_MORE_VIEWS = 0.45, 0.45

_ARMS = [{"is_control": True, "is_test": False}, {"is_control": False, "is_test": True}]


def build_user_pool(feed: DataFrame) -> DataFrame:
    """Aggregate views and likes for each user in the feed."""
    return feed.groupBy("user_id").agg(*views_and_likes())


def _compute_distribution(df: DataFrame, value: Column | str) -> DataFrame:
    counts = materialize(df.groupBy(value).agg(count("*").alias("users")))
    return counts.withColumn("p", col("users") / counts.select(F.sum("users")).scalar())


def views_distribution(pool: DataFrame) -> DataFrame:
    """Return the number and share of users for each view count."""
    return _compute_distribution(pool, "views")


def ctr_distribution(user_days: DataFrame) -> DataFrame:
    """Return the number and share of user-days per CTR bin of width 0.01, excluding those without views."""
    bins = _compute_distribution(
        user_days.filter(col("views") > 0), floor_steps(ctr(), 2).alias("ctr_percent")
    )
    return bins.select(
        "ctr_percent", (col("ctr_percent") / 100).alias("ctr"), "users", "p"
    )


def count_cumulative_users(feed: DataFrame, start: date) -> DataFrame:
    """Count cumulative distinct users per date from ``start``. ``feed`` must not contain earlier dates."""
    users = feed.groupBy("user_id").agg(
        F.min("event_date").alias("end_date"), F.max("event_date").alias("last")
    )
    new_users = materialize(
        users.groupBy("end_date").agg(
            count("*").alias("arrived"), F.max("last").alias("last")
        )
    )
    calendar = new_users.select(
        explode(sequence(lit(start), F.max("last"))).alias("end_date")
    )
    # The unpartitioned window is safe because there is only one row per date.
    cumsum = coalesce(F.sum("arrived").over(Window.orderBy("end_date")), lit(0))
    return (
        calendar.join(new_users, "end_date", "left")
        .select(
            "end_date",
            (datediff("end_date", lit(start)) + 1).alias("duration_days"),
            cumsum.alias("users"),
        )
        .withColumn("per_arm", expr("users DIV 2"))
    )


def count_users_per_arm(visits: DataFrame, end_dates: Sequence[date]) -> list[int]:
    """Return half the number of distinct users in ``visits`` up to and including each end date."""
    first_seen = visits.groupBy("user_id").agg(F.min("event_date").alias("arrived"))
    return [
        n // 2
        for n in first_seen.agg(
            *[count_if(col("arrived") <= day) for day in end_dates]
        ).first()
    ]


def resample(
    pool: DataFrame, replicates: int, seed: int, per_arm: int | None = None
) -> DataFrame:
    """Sample arms ``a`` and ``b`` with replacement, each with ``per_arm`` users (default: half the pool)."""
    indexed_pool = materialize(add_row_numbers(pool, "user_id"))
    pool_size = indexed_pool.count()
    per_arm = pool_size // 2 if per_arm is None or not pool_size else per_arm
    draws = (
        pool.sparkSession.range(2 * replicates * per_arm)
        .select(
            (col("id") % replicates + 1).cast("int").alias("rep"),
            when(col("id") % (2 * replicates) < replicates, "a")
            .otherwise("b")
            .alias("arm"),
            (call_function("div", col("id"), lit(2 * replicates)) + 1).alias("draw_no"),
        )
        .withColumn(
            "row_no",
            random_bits(seed, "draw", "rep", "arm", "draw_no") % max(pool_size, 1),
        )
    )
    return draws.join(indexed_pool, "row_no").select(
        "rep", "arm", "draw_no", *pool.columns
    )


def _like_probability() -> Column:
    return least(coalesce(ctr(), lit(0.0)), lit(1.0))


def _extra_like_probabilities(is_affected: Column) -> tuple[Column, Column]:
    """Return the probabilities that a user gains exactly one and exactly two extra likes."""
    p_like = when(is_affected, _like_probability()).otherwise(0.0)
    return (
        ONE_MORE_VIEW * p_like + TWO_MORE_VIEWS * 2 * p_like * (1 - p_like),
        TWO_MORE_VIEWS * p_like * p_like,
    )


def inject_effect(pool: DataFrame, threshold: int, seed: int) -> DataFrame:
    """Add simulated extra views and likes for users with at least ``threshold`` views."""
    draw = uniform(seed, "extra views", "user_id")
    extra_views = (
        when(draw < ONE_MORE_VIEW, 1)
        .when(draw < ONE_MORE_VIEW + TWO_MORE_VIEWS, 2)
        .otherwise(0)
    )
    first_like, second_like = (
        (
            (col("extra_views") >= view)
            & (uniform(seed, f"like {view}", "user_id") < _like_probability())
        ).cast("long")
        for view in (1, 2)
    )
    return (
        pool.withColumn("eligible", col("views") >= threshold)
        .withColumn(
            "extra_views", when(col("eligible"), extra_views).otherwise(0).cast("long")
        )
        .withColumn("extra_likes", first_like + second_like)
    )


def _simulate_welch_tests(
    cells: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Run Welch's test per metric and replicate on two arms sampled from ``cells``."""
    features = {
        f"{metric}_{power}": coalesce(col(metric) ** power, lit(0.0))
        for metric in metrics
        for power in range(3)
    }
    metric_rows = explode_rows(
        {
            "metric": metric,
            **{
                name: col(f"{metric}_{power}")
                for power, name in enumerate(("n", "sum", "squares"))
            },
        }
        for metric in metrics
    )
    sums = compute_multinomial_sums(
        cells, [*by, "is_control", "is_test"], features, replicates, seed
    ).select("*", metric_rows)
    sum_sq_dev = col("squares") - try_divide(col("sum") ** 2, "n")
    # For a constant sample the subtraction leaves only floating-point error, so treat it as zero.
    variance = when(
        sum_sq_dev > 1e-13 * col("squares"), try_divide(sum_sq_dev, col("n") - 1)
    ).otherwise(0.0)
    moments = sums.withColumns({"mean": try_divide("sum", "n"), "variance": variance})
    return welch_from_moments(moments, [*by, "metric", "rep"])


def _count_rejections(
    results: DataFrame, scenarios: DataFrame, join_key: str, alpha: Column | float
) -> DataFrame:
    """Add a ``rejections`` count to each scenario; 0 if it has no test results (e.g. an empty pool)."""
    joined = scenarios.join(results.select(join_key, "p_value"), join_key, "left")
    return joined.groupBy(*scenarios.columns).agg(
        count_if(col("p_value") < alpha).alias("rejections")
    )


def estimate_false_positive_rates(
    pool: DataFrame,
    replicates: int,
    seed: int,
    alpha_percents: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Estimate the A/A rejection rate of Welch's test per metric and alpha, with arms half the pool's size."""
    metrics = ("likes", "views", "ctr")
    user_counts = materialize(
        pool.groupBy("views", "likes").agg(count("*").alias("weight"))
    )
    per_arm = (user_counts.agg(F.sum("weight")).first()[0] or 0) // 2
    cells = user_counts.select(
        "*", ctr().alias("ctr"), lit(per_arm).alias("sample_size"), explode_rows(_ARMS)
    )
    scenarios = pool.sparkSession.range(1).select(
        explode_rows(
            {"metric": metric, "alpha_percent": percent}
            for metric in metrics
            for percent in alpha_percents
        ),
        lit(per_arm).cast("long").alias("n_per_arm"),
    )
    results = _simulate_welch_tests(cells, [], metrics, replicates, seed)
    counts = _count_rejections(results, scenarios, "metric", col("alpha_percent") / 100)
    return counts.withColumn("false_positive_rate", col("rejections") / replicates)


def estimate_rejection_rates(
    pool: DataFrame,
    designs: Sequence[Mapping[str, object]],
    replicates: int,
    seed: int,
    alpha: float = ALPHA,
) -> DataFrame:
    """Estimate the rejection rate of Welch's test on likes for each experiment design.

    A design specifies ``n_per_arm``, the effect's ``threshold`` (``None`` for no effect) and ``triggered``,
    which restricts the test to sampled users who meet the threshold. Other keys pass through as labels.
    The treatment arm is sampled from each user's three possible outcomes, weighted by probability.
    """
    design_rows = explode_rows(
        {
            **design,
            "design": design_id,
            "n_per_arm": lit(design["n_per_arm"]).cast("long"),
            "threshold": lit(design["threshold"]).cast("int"),
        }
        for design_id, design in enumerate(designs)
    )
    is_eligible = col("views") >= col("threshold")
    p1, p2 = _extra_like_probabilities(col("is_test") & is_eligible)
    outcome_rows = explode_rows(
        {"gain": gain, "chance": prob}
        for gain, prob in enumerate((1 - p1 - p2, p1, p2))
    )
    likes = when(~col("triggered") | is_eligible, col("likes") + col("gain"))
    # Decimal sums do not depend on row order, which keeps the sampling deterministic.
    weight = F.sum((col("count") * col("chance")).cast("decimal(28, 12)"))
    cells = (
        pool.groupBy("views", "likes")
        .count()
        .select("*", design_rows)
        .select("*", explode_rows(_ARMS))
        .select("*", outcome_rows)
        .groupBy(
            "design",
            "is_control",
            "is_test",
            col("n_per_arm").alias("sample_size"),
            likes.alias("likes"),
        )
        .agg(weight.alias("weight"))
    )
    results = _simulate_welch_tests(cells, ["design"], ["likes"], replicates, seed)
    counts = _count_rejections(
        results, pool.sparkSession.range(1).select(design_rows), "design", alpha
    )
    rates = counts.withColumn("rejection_rate", col("rejections") / replicates).drop(
        "design", "rejections"
    )
    return rates.withColumn("meets_target", col("rejection_rate") >= TARGET_POWER)


def estimate_required_sample_size(
    pool: DataFrame,
    thresholds: Sequence[int],
    alpha: float = ALPHA,
    power: float = TARGET_POWER,
) -> DataFrame:
    """Estimate the sample size per arm by normal approximation, testing all users or only affected users."""
    z_squared = round(
        (NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)) ** 2, 5
    )
    design_rows = explode_rows(
        {"threshold": t, "triggered": flag}
        for t in thresholds
        for flag in (False, True)
    )
    is_eligible = col("views") >= col("threshold")
    p1, p2 = _extra_like_probabilities(is_eligible)
    gain = p1 + 2 * p2

    def if_tested(value: Column) -> Column:
        return when(
            col("user_id").isNotNull() & (~col("triggered") | is_eligible), value
        )

    # An all-null placeholder row keeps each design in the result when the pool is empty.
    padded_pool = pool.unionByName(
        pool.sparkSession.range(1).select(), allowMissingColumns=True
    )
    moments = (
        padded_pool.select("*", design_rows)
        .groupBy("threshold", "triggered")
        .agg(
            count("user_id").alias("pool_size"),
            count(if_tested(col("user_id"))).alias("tested_users"),
            var_pop(if_tested(col("likes"))).alias("var_control"),
            (
                var_pop(if_tested(col("likes") + gain))
                + avg(if_tested(p1 + 4 * p2 - gain**2))
            ).alias("var_treated"),
            avg(if_tested(gain)).alias("effect"),
        )
    )
    n_required = try_divide(
        z_squared * (col("var_control") + col("var_treated")), col("effect") ** 2
    )
    return moments.withColumn(
        "n_per_arm", n_required * try_divide("pool_size", "tested_users")
    ).drop("pool_size")
