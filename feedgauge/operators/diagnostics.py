"""Experiment validity checks and recommendation fatigue metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from feedgauge.functions.columns import explode_rows, totals
from feedgauge.functions.distributions import normal_two_sided
from feedgauge.functions.events import is_view
from feedgauge.operators import significance
from feedgauge.operators.experiments import GROUP, Experiments
from feedgauge.operators.joins import DateRanges
from feedgauge.session import materialize

_WEEK_DAYS = 7


def _find_overlapping_experiments(catalog: DataFrame) -> DataFrame:
    """For each experiment, count the others that use one of its groups on overlapping dates.

    Two ranges overlap if one starts within the other, so matching only start dates avoids comparing all pairs.
    """
    arms = catalog.withColumn(
        "exp_group", explode(array("control_group", "test_group"))
    )
    start_dates = arms.filter(col("start_date") <= col("end_date")).selectExpr(
        "experiment_id AS other_id", "exp_group", "start_date AS event_date"
    )
    overlaps = DateRanges(arms.select(*GROUP, "start_date", "end_date")).match(
        start_dates, on=["exp_group"]
    )
    exp_id = col("experiment_id")
    other_id = col("other_id")
    symmetric_pairs = explode_rows(
        [
            {"experiment_id": exp_id, "other_id": other_id},
            {"experiment_id": other_id, "other_id": exp_id},
        ]
    )
    pairs = overlaps.filter(exp_id != other_id).select(symmetric_pairs)
    return pairs.groupBy("experiment_id").agg(count_distinct(other_id).alias("clashes"))


def check_validity(
    catalog: DataFrame, feed: DataFrame, alpha: float = significance.ALPHA
) -> DataFrame:
    """Check each experiment for sample ratio mismatch, prior-week user CTR bias (A/A) and overlaps (``clashes``)."""
    sample_sizes = (
        Experiments(catalog)
        .units(feed)
        .groupBy("experiment_id")
        .agg(*[count_if(f"is_{arm}").alias(f"n_{arm}") for arm in significance.SIDES])
    )
    week_before = {
        "start_date": date_sub("start_date", _WEEK_DAYS),
        "end_date": date_sub("start_date", 1),
    }
    pre_period_units = (
        Experiments(catalog.withColumns(week_before))
        .units(feed)
        .withColumnRenamed("ctr", "value")
    )
    aa_results = significance.welch(pre_period_units, ["experiment_id"]).selectExpr(
        "experiment_id",
        "mean_control AS aa_control",
        "mean_test AS aa_test",
        "p_value AS aa_p",
    )
    n_control = col("n_control")
    n_test = col("n_test")
    return (
        catalog.select("experiment_id")
        .join(sample_sizes, "experiment_id", "left")
        .withColumn(
            "split_p",
            normal_two_sided(
                try_divide(F.abs(n_control - n_test), sqrt(n_control + n_test))
            ),
        )
        .join(aa_results, "experiment_id", "left")
        .join(_find_overlapping_experiments(catalog), "experiment_id", "left")
        .fillna(0, ["n_control", "n_test", "clashes"])
        .withColumn(
            "is_balanced",
            ((col("split_p") >= alpha) & (col("aa_p") >= alpha)).eqNullSafe(True),
        )
    )


def _exposure_metrics(user_post_views: DataFrame) -> DataFrame:
    """Compute view and post totals, the repeat view share and the view share of the top 1% of posts per group.

    Ranking uses a histogram with one row per distinct view count, which stays small however many posts there are.
    """
    view_histogram = (
        user_post_views.dropna(subset=["post_id"])
        .groupBy(*GROUP, "post_id")
        .agg(*totals("views"), count("*").alias("pairs"))
        .groupBy(*GROUP, col("views").alias("each"))
        .agg(count("*").alias("posts"), *totals("views", "pairs"))
    )
    window = Window.partitionBy(*GROUP)
    preceding_posts = F.sum("posts").over(window.orderBy(desc("each"))) - col("posts")
    top_post_count = greatest(
        least(ceil(F.sum("posts").over(window) / 100) - preceding_posts, col("posts")),
        lit(0),
    )
    return (
        view_histogram.withColumn("top_views", top_post_count * col("each"))
        .groupBy(*GROUP)
        .agg(
            *totals("views", "posts"),
            ((F.sum("views") - F.sum("pairs")) / F.sum("views")).alias("repeat_share"),
            (F.sum("top_views") / F.sum("views")).alias("top_share"),
        )
    )


def fatigue_metrics(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the repeat view share, the view share of the top 1% of posts and churned users per group.

    A user has churned if they have no feed activity in the week after the experiment.
    """
    is_post_view = is_view() & col("post_id").isNotNull()
    user_post_views = materialize(
        Experiments(catalog)
        .assign(feed)
        .groupBy(
            *GROUP,
            "end_date",
            "user_id",
            when(is_post_view, col("post_id")).alias("post_id"),
        )
        .agg(count_distinct(when(is_post_view, col("time"))).alias("views"))
    )
    week_after = {
        "start_date": date_add("end_date", 1),
        "end_date": date_add("end_date", _WEEK_DAYS),
    }
    followup_ranges = DateRanges(
        catalog.select("experiment_id", "end_date").withColumns(week_after)
    )
    retained_users = (
        followup_ranges.match(feed.filter(followup_ranges.covers()))
        .groupBy("experiment_id", "user_id")
        .count()
    )
    last_day = lit(feed.agg(F.max(unix_date("event_date"))).first()[0])
    is_followup_complete = unix_date(F.max("end_date")) + _WEEK_DAYS < last_day
    user_counts = (
        user_post_views.select(*GROUP, "end_date", "user_id")
        .distinct()
        .join(retained_users, ["experiment_id", "user_id"], "left")
        .groupBy(*GROUP)
        .agg(
            count("*").alias("users"),
            when(is_followup_complete, count_if(isnull("count"))).alias("gone_users"),
        )
    )
    metrics = user_counts.join(
        _exposure_metrics(user_post_views), list(GROUP), "left"
    ).fillna(0, ["views", "posts"])
    return metrics.select(
        *GROUP, "users", "views", "posts", "repeat_share", "top_share", "gone_users"
    )
