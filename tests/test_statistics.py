import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import joins, ranking, significance
from feedgauge.plans import campaigns, experiments
from tests.support import assert_same_rows, make_df, collect_by_key, collect_dicts


def make_samples_df(spark, **cases):
    rows = [
        (case, arm, value)
        for case, samples in cases.items()
        for arm in (0, 1)
        for value in samples[arm]
    ]
    case, arm, value = zip(*rows)
    values = [None if number is None else float(number) for number in value]
    return make_df(
        spark,
        case=case,
        is_control=[a == 0 for a in arm],
        is_test=[a == 1 for a in arm],
        value=values,
    )


def test_textbook_values_and_swapped_arms(spark):
    a, b = [1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10]
    samples_df = make_samples_df(spark, plain=(a, b), swapped=(b, a))
    welch = collect_by_key(significance.welch(samples_df, ["case"]), "case")
    mann_whitney = collect_by_key(
        significance.mann_whitney(samples_df, ["case"]), "case"
    )
    for case, sign, u in (("plain", -1, 5), ("swapped", 1, 20)):
        expected = [sign * 1.897367, 5.882353, 0.107531]
        assert [welch[case][name] for name in ("t", "df", "p_value")] == pytest.approx(
            expected, abs=1e-6
        )
        assert [
            mann_whitney[case][name] for name in ("u", "z", "p_value")
        ] == pytest.approx([u, 1.471196, 0.141238], abs=1e-6)


def test_undefined_statistics_are_null_and_not_significant(spark):
    cases = {
        "empty": ([], [1, 2]),
        "single": ([1], [1, 2, 3]),
        "constant": ([0.1] * 301, [0.7] * 207),
    }
    samples_df = make_samples_df(
        spark, tied=([0.1] * 30, [0.1] * 7), one_varies=([0.1] * 9, [5, 6, 7]), **cases
    )
    samples_df = samples_df.repartition(13)
    welch = collect_by_key(significance.welch(samples_df, ["case"]), "case")
    for case in ("tied", *cases):
        assert [welch[case][name] for name in ("t", "df", "p_value", "reject")] == [
            None,
            None,
            None,
            False,
        ]
    assert (
        welch["one_varies"]["df"] == pytest.approx(2) and welch["one_varies"]["reject"]
    )
    mann_whitney = collect_by_key(
        significance.mann_whitney(samples_df, ["case"]), "case"
    )
    assert [
        mann_whitney["empty"][name] for name in ("u", "z", "p_value", "reject")
    ] == [None, None, None, False]
    assert [mann_whitney["tied"][name] for name in ("u", "z", "p_value", "reject")] == [
        105,
        None,
        None,
        False,
    ]


@pytest.fixture(scope="module")
def scattered():
    """Return random (key, id, value) rows with keys "a" and null, mixed signs and magnitudes, and about a third zeros."""
    rng = random.Random(3)

    def draw_value():
        return rng.choice(
            [
                0.0,
                float(rng.randint(-3, 3)),
                rng.uniform(-1, 1) * 10 ** rng.randint(-9, 30),
            ]
        )

    return [(rng.choice(["a", None]), row_id, draw_value()) for row_id in range(600)]


def make_repartitioned_df(spark, rows):
    return make_df(
        spark, **dict(zip(("key", "id", "value"), zip(*rows, ("a", -1, None))))
    ).repartition(5)


@pytest.mark.parametrize("common_values", [20, ranking.COMMON_VALUES])
def test_midranks_match_brute_force_reference(
    spark, scattered, monkeypatch, common_values
):
    monkeypatch.setattr(ranking, "COMMON_VALUES", common_values)
    ranked = collect_by_key(
        ranking.add_midranks(make_repartitioned_df(spark, scattered), ["key"], "value"),
        "id",
    )
    assert len(ranked) == len(scattered)
    for key, row_id, value in scattered:
        group = [other for other_key, _, other in scattered if other_key == key]
        assert ranked[row_id]["ties"] == group.count(value)
        assert (
            ranked[row_id]["midrank"]
            == sum(other < value for other in group) + (group.count(value) + 1) / 2
        )


def test_exact_quantiles_match_sorted_list_lookup(spark, scattered):
    percentiles = (0, 1, 50, 90, 100)
    actual = ranking.compute_exact_quantiles(
        make_repartitioned_df(spark, scattered), ["key"], "value", percentiles
    ).collect()
    groups = {
        key: sorted(value for row_key, _, value in scattered if row_key == key)
        for key in ("a", None)
    }
    assert {(row.key, row.percentile): row.value for row in actual} == {
        (key, p): group[min(p * len(group) // 100, len(group) - 1)]
        for key, group in groups.items()
        for p in percentiles
    }


def test_mann_whitney_and_welch_match_reference_formulas(spark, scattered):
    a, b = ([value for key, _, value in scattered if key == arm] for arm in ("a", None))
    samples_df = make_samples_df(spark, case=(a, b)).repartition(5)
    assert significance.mann_whitney(samples_df, []).first().u == sum(
        (x > y) + (x == y) / 2 for x in a for y in b
    )
    standard_error = math.sqrt(
        statistics.variance(a) / len(a) + statistics.variance(b) / len(b)
    )
    expected_t = (statistics.mean(a) - statistics.mean(b)) / standard_error
    assert significance.welch(samples_df, []).first().t == pytest.approx(expected_t)


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        dict(
            ranking.add_row_numbers(
                spark.range(40_000, numPartitions=n), "id"
            ).collect()
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition and sorted(
        single_partition.values()
    ) == list(range(40_000))


@pytest.mark.parametrize(
    "job", [experiments.smoothed_ctr, campaigns.campaign_participant_activity]
)
def test_results_match_with_and_without_broadcast_join(
    spark, awkward_dir, monkeypatch, job
):
    broadcast_result = collect_dicts(job(spark, awkward_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(job(spark, awkward_dir), broadcast_result)


def test_ab_test_report_writes_supporting_tables(spark, sample_dir, tmp_path):
    results = collect_by_key(
        experiments.ab_test_report(spark, sample_dir, output=str(tmp_path)),
        "method",
        "metric",
    )
    users_df, buckets_df, groups_df, histogram_df, differences_df = (
        spark.read.parquet(str(tmp_path / table))
        for table in (
            "users",
            "buckets",
            "groups",
            "histogram",
            "bootstrap_differences",
        )
    )
    control, test = groups_df.orderBy("exp_group").collect()
    assert (
        users_df.count()
        == buckets_df.agg(F.sum("users")).first()[0]
        == control.users + test.users
    )
    welch = results["welch", "ctr"]
    assert (
        histogram_df.agg(F.sum("users")).first()[0]
        == welch["n_control"] + welch["n_test"]
    )
    assert control.mean_ctr == pytest.approx(welch["mean_control"])
    count, min_diff, max_diff = differences_df.agg(
        *[agg_fn("difference") for agg_fn in (F.count, F.min, F.max)]
    ).first()
    assert count == 2000 and min_diff < test.global_ctr - control.global_ctr < max_diff
