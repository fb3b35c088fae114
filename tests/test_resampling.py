"""Test the randomized jobs against user-level reference simulations in NumPy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedgauge.operators import bootstrap, power, resampling
from feedgauge.operators.experiments import Experiments
from feedgauge.plans import experiments, experiments_sql, planning
from feedgauge.plans.common_sql import VIEWS_LIKES, WITH_LOGS
from feedgauge.sources.tables import EXPERIMENTS, FEED
from tests.support import query_duckdb_rows, make_df, collect_by_key, collect_dicts

POOL_SQL = f"""{WITH_LOGS}
SELECT user_id, {VIEWS_LIKES} FROM feed WHERE event_date BETWEEN '2024-10-18' AND '2024-10-24' GROUP BY 1 ORDER BY 1"""


def load_pool_arrays(data_dir):
    return np.array(
        [(row["views"], row["likes"]) for row in query_duckdb_rows(POOL_SQL, data_dir)]
    ).T


def load_unit_arrays(data_dir):
    """Return an array of per-user (1, views, likes) rows for each experiment and group."""
    arms = defaultdict(list)
    for row in query_duckdb_rows(f"{experiments_sql.USER_CTR} ORDER BY ALL", data_dir):
        arms[row["experiment_id"], row["exp_group"]].append(
            (1, row["views"], row["likes"])
        )
    return {arm: np.array(units) for arm, units in arms.items()}


def compute_welch_p_value(a, b):
    a, b = a[~np.isnan(a)], b[~np.isnan(b)]
    if min(len(a), len(b)) < 2 or np.ptp(a) + np.ptp(b) == 0:
        return 1.0
    x = a.var(ddof=1) / len(a)
    y = b.var(ddof=1) / len(b)
    t = abs(a.mean() - b.mean()) / math.sqrt(x + y)
    dof = (x + y) ** 2 / (x * x / (len(a) - 1) + y * y / (len(b) - 1))
    angle = math.atan(t / math.sqrt(dof))
    integral = (
        np.mean(np.cos((np.arange(200) + 0.5) / 200 * angle) ** (dof - 1)) * angle
    )
    return 1 - 2 * integral * math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)


def simulate_rejection_rate(views, likes, n_per_arm, threshold, triggered, replicates):
    rng, rejections = np.random.default_rng(11), 0
    for _ in range(replicates):
        control_idx, test_idx = rng.integers(len(views), size=(2, n_per_arm))
        treated_idx = test_idx[
            views[test_idx] >= (math.inf if threshold is None else threshold)
        ]
        extra_views = rng.choice(3, len(treated_idx), p=[0.1, 0.45, 0.45])
        treated_likes = likes[treated_idx] + rng.binomial(
            extra_views, np.minimum(likes[treated_idx] / views[treated_idx], 1)
        )
        if triggered:
            arms = likes[control_idx[views[control_idx] >= threshold]], treated_likes
        else:
            arms = likes[control_idx], np.concatenate(
                [treated_likes, likes[test_idx[~np.isin(test_idx, treated_idx)]]]
            )
        rejections += compute_welch_p_value(*(arm.astype(float) for arm in arms)) < 0.05
    return rejections / replicates


def assert_same_rate(actual, reference, reference_replicates):
    mean_rate = (actual + reference) / 2
    assert (
        abs(actual - reference)
        <= 4
        * math.sqrt(mean_rate * (1 - mean_rate) * (1 / 1000 + 1 / reference_replicates))
        + 0.002
    )


def test_sample_split_across_blocks_is_multinomial(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_CELLS", 4)
    values = np.arange(40)
    weights = np.array([500, *range(1, 40)])
    cells_df = make_df(
        spark, key=["a"] * 40, value=values, weight=weights, sample_size=[300] * 40
    )
    features = {"n": lit(1), "sum": col("value")}
    sums = collect_by_key(
        resampling.compute_multinomial_sums(cells_df, ["key"], features, 2500, seed=1),
        "rep",
    )
    assert sorted(sums) == list(range(1, 2501)) and {
        row["n"] for row in sums.values()
    } == {300}
    population = np.repeat(values, weights)
    totals = np.array([row["sum"] for row in sums.values()])
    assert totals.mean() == pytest.approx(
        300 * population.mean(), abs=4 * math.sqrt(300 * population.var() / 2500)
    )
    assert totals.std() == pytest.approx(math.sqrt(300 * population.var()), rel=0.06)
    assert (
        collect_by_key(
            resampling.compute_multinomial_sums(
                cells_df.repartition(7), ["key"], features, 2500, seed=1
            ),
            "rep",
        )
        == sums
    )
    assert (
        collect_by_key(
            resampling.compute_multinomial_sums(
                cells_df, ["key"], features, 2500, seed=2
            ),
            "rep",
        )
        != sums
    )


def test_bootstrap_sums_have_poisson_moments(spark, each_data_dir):
    replicates = defaultdict(list)
    for row in experiments.poisson_bootstrap(spark, each_data_dir).collect():
        replicates[row.experiment_id, row.exp_group].append(
            (row.total_weight, row.weighted_views, row.weighted_likes)
        )
        assert row.global_ctr == (
            row.weighted_likes / row.weighted_views if row.weighted_views else None
        )
    arms = load_unit_arrays(each_data_dir)
    assert replicates.keys() == arms.keys()
    for arm, units in arms.items():
        sums = np.array(replicates[arm])
        expected_std = np.sqrt((units**2).sum(axis=0))
        assert len(sums) == 2000
        assert (
            abs(sums.mean(axis=0) - units.sum(axis=0))
            <= 4.5 * expected_std / math.sqrt(2000)
        ).all()
        assert sums.std(axis=0) == pytest.approx(expected_std, rel=0.1)


def test_bootstrap_interval_matches_reference_simulation(spark, each_data_dir):
    arms = load_unit_arrays(each_data_dir)
    rng = np.random.default_rng(5)
    actual = collect_by_key(
        experiments.bootstrap_difference(spark, each_data_dir), "experiment_id"
    )
    for experiment in query_duckdb_rows("SELECT * FROM experiments", each_data_dir):
        arm_keys = [
            (experiment["experiment_id"], experiment[column])
            for column in ("control_group", "test_group")
        ]
        if not all(arm in arms and arms[arm][:, 1].any() for arm in arm_keys):
            assert experiment["experiment_id"] not in actual
            continue
        sums = {
            arm: rng.poisson(1, (10_000, len(arms[arm]))) @ arms[arm]
            for arm in arm_keys
        }
        control, test = (
            sums[arm][(sums[arm_keys[0]][:, 1] > 0) & (sums[arm_keys[1]][:, 1] > 0)]
            for arm in arm_keys
        )
        bounds = np.quantile(
            test[:, 2] / test[:, 1] - control[:, 2] / control[:, 1],
            [0.01, 0.045, 0.955, 0.99],
        )
        row = actual[experiment["experiment_id"]]
        assert (
            bounds[0] <= row["ci_low"] <= bounds[1]
            and bounds[2] <= row["ci_high"] <= bounds[3]
        )
        control_ctr, test_ctr = (
            arms[arm][:, 2].sum() / arms[arm][:, 1].sum() for arm in arm_keys
        )
        assert row["observed_diff"] == pytest.approx(test_ctr - control_ctr)
        assert row["valid_reps"] / 2000 == pytest.approx(len(test) / 10_000, abs=0.05)
        assert row["excludes_zero"] == (row["ci_low"] > 0 or row["ci_high"] < 0)


@pytest.mark.parametrize(
    "run",
    [
        lambda feed_df, _: power.resample(power.build_user_pool(feed_df), 3, seed=1),
        lambda feed_df, _: power.inject_effect(
            power.build_user_pool(feed_df), 10, seed=1
        ),
        lambda feed_df, _: power.estimate_false_positive_rates(
            power.build_user_pool(feed_df), 200, seed=1
        ),
        lambda feed_df, _: power.estimate_rejection_rates(
            power.build_user_pool(feed_df),
            [{"n_per_arm": 900, "threshold": 10, "triggered": True}],
            200,
            seed=1,
        ),
        lambda feed_df, experiments_df: bootstrap.replicate_ctr(
            Experiments(experiments_df).units(feed_df), 20, seed=1
        ),
    ],
)
def test_same_seed_gives_same_rows_regardless_of_partitioning(spark, awkward_dir, run):
    feed_df = FEED.read(spark, awkward_dir)
    experiments_df = EXPERIMENTS.read(spark, awkward_dir)
    assert Counter(run(feed_df, experiments_df).collect()) == Counter(
        run(feed_df.repartition(11, "post_id"), experiments_df).collect()
    )


def test_resampled_users_are_uniform_draws_from_the_pool(spark, sample_dir):
    pool = collect_by_key(query_duckdb_rows(POOL_SQL, sample_dir), "user_id")
    draws = collect_by_key(
        planning.resample_units(spark, sample_dir), "rep", "arm", "draw_no"
    )
    assert set(draws) == {
        (rep, arm, n + 1)
        for rep in range(1, 21)
        for arm in "ab"
        for n in range(len(pool) // 2)
    }
    assert all(pool[row["user_id"]].items() <= row.items() for row in draws.values())
    counts = Counter(row["user_id"] for row in draws.values())
    expected = len(draws) / len(pool)
    chi_square = sum((counts[user_id] - expected) ** 2 / expected for user_id in pool)
    assert chi_square == pytest.approx(len(pool), abs=4 * math.sqrt(2 * len(pool)))
    assert (
        0.6
        < len({(row["rep"], row["user_id"]) for row in draws.values()}) / 20 / len(pool)
        < 0.66
    )


def test_injected_effect_matches_expected_probabilities(spark):
    views_likes = lit([[29, 9], [30, 6], [40, 90], [0, 1]])[col("id") % 4]
    pool_df = spark.range(80_000).select(
        col("id").alias("user_id"),
        views_likes[0].alias("views"),
        views_likes[1].alias("likes"),
    )
    outcomes = (
        power.inject_effect(pool_df, 30, seed=1)
        .groupBy("views", "extra_views", "extra_likes")
        .count()
        .collect()
    )
    expected = {
        (29, 0, 0): 1,
        (0, 0, 0): 1,
        (40, 0, 0): 0.1,
        (40, 1, 1): 0.45,
        (40, 2, 2): 0.45,
        (30, 0, 0): 0.1,
    }
    expected |= {
        (30, 1, 0): 0.36,
        (30, 1, 1): 0.09,
        (30, 2, 0): 0.288,
        (30, 2, 1): 0.144,
        (30, 2, 2): 0.018,
    }
    assert {row[:3]: row[3] / 20_000 for row in outcomes} == pytest.approx(
        expected, abs=0.012
    )


def test_inject_effect_preserves_original_user_metrics(spark, sample_dir):
    users = collect_by_key(
        planning.inject_effect(spark, sample_dir).select("user_id", "views", "likes"),
        "user_id",
    )
    assert users == collect_by_key(query_duckdb_rows(POOL_SQL, sample_dir), "user_id")


def test_false_positive_rates_match_reference_simulation(spark, each_data_dir):
    views, likes = load_pool_arrays(each_data_dir).astype(float)
    metrics = {
        "views": views,
        "likes": likes,
        "ctr": likes / np.where(views > 0, views, np.nan),
    }
    draws = np.random.default_rng(3).integers(
        len(views), size=(3000, 2, len(views) // 2)
    )
    p_values = {
        name: np.array([compute_welch_p_value(*values[arms]) for arms in draws])
        for name, values in metrics.items()
    }
    rows = collect_by_key(
        planning.aa_false_positive_rate(spark, each_data_dir), "metric", "alpha_percent"
    )
    assert len(rows) == 9
    for (metric, alpha_percent), row in rows.items():
        assert row["n_per_arm"] == len(views) // 2
        assert_same_rate(
            row["false_positive_rate"],
            np.mean(p_values[metric] < alpha_percent / 100),
            3000,
        )


def test_sample_size_study_matches_reference_simulation(spark, each_data_dir, tmp_path):
    views, likes = load_pool_arrays(each_data_dir)
    sample_sizes = collect_by_key(
        planning.available_sample(spark, each_data_dir), "duration_days"
    )
    rows = collect_by_key(
        planning.sample_size_study(spark, each_data_dir, output=str(tmp_path)),
        "scenario",
    )
    assert len(rows) == len(planning.SCENARIOS)
    for name, weeks, threshold, triggered in planning.SCENARIOS:
        assert rows[name]["n_per_arm"] == sample_sizes[7 * weeks]["per_arm"]
        reference_rate = simulate_rejection_rate(
            views, likes, rows[name]["n_per_arm"], threshold, triggered, 2000
        )
        assert_same_rate(rows[name]["rejection_rate"], reference_rate, 2000)
    for table in ("views_distribution", "ctr_distribution"):
        assert spark.read.parquet(str(tmp_path / table)).agg(F.sum("p")).first()[
            0
        ] == pytest.approx(1)


@pytest.mark.parametrize(
    "job", [planning.power_curve, planning.power_by_duration, planning.triggered_power]
)
def test_power_matches_reference_simulation(spark, sample_dir, job):
    views, likes = load_pool_arrays(sample_dir)
    for row in collect_dicts(job(spark, sample_dir)):
        reference_rate = simulate_rejection_rate(
            views, likes, row["n_per_arm"], row["threshold"], row["triggered"], 400
        )
        assert_same_rate(row["power"], reference_rate, 400)
        assert row["meets_target"] == (row["power"] >= 0.8)
