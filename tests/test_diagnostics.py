"""Tests for histograms, the ordered funnel and experiment health checks."""

from datetime import date

import numpy as np
import pytest

from feedgauge.operators.histograms import histogram
from feedgauge.plans import experiments, reports
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    make_df,
    collect_by_key,
    message,
    collect_dicts,
    make_records,
)


def assert_same_histogram(rows, values, bins):
    frequencies, edges = np.histogram(values, bins)
    rows = sorted(rows, key=lambda row: row["bin_no"])
    assert [row["frequency"] for row in rows] == list(frequencies)
    assert [rows[0]["bin_low"], *(row["bin_high"] for row in rows)] == pytest.approx(
        list(edges)
    )


@pytest.mark.parametrize("bins", [None, 7])
def test_histogram_bins_match_numpy(spark, bins):
    rng = np.random.default_rng(0)
    samples = {
        "normal": rng.normal(size=900),
        None: rng.lognormal(0, 2, 400),
        "few": rng.random(5),
    }
    edge_cases = {"constant": [2.0, 2.0, None, np.nan, np.inf], "empty": [None]}
    pairs = [
        (key, value)
        for key, values in (samples | edge_cases).items()
        for value in values
    ]
    rows = collect_dicts(
        histogram(
            make_df(spark, **dict(zip(("key", "x"), zip(*pairs)))), ["key"], "x", bins
        )
    )
    for key, values in samples.items():
        assert_same_histogram(
            [row for row in rows if row["key"] == key], values, bins or "auto"
        )
    assert [tuple(row.values()) for row in rows if row["key"] in edge_cases] == [
        ("constant", 0, 1, 2.0, 2.0, 2)
    ]


def test_bootstrap_histograms_match_saved_replicates(spark, sample_dir, tmp_path):
    rows = collect_dicts(
        experiments.bootstrap_distributions(
            spark, sample_dir, str(tmp_path), replicates=300, bins=12
        )
    )
    replicate_groups = (
        spark.read.parquet(str(tmp_path / "replicates"))
        .toPandas()
        .groupby(["experiment_id", "series"])
    )
    intervals = collect_by_key(
        experiments.bootstrap_difference(spark, sample_dir, replicates=300),
        "experiment_id",
    )
    assert len(replicate_groups) == 3 * len(intervals)
    for (experiment_id, series), group_pdf in replicate_groups:
        bin_rows = [
            row
            for row in rows
            if (row["experiment_id"], row["series"]) == (experiment_id, series)
        ]
        assert_same_histogram(
            bin_rows,
            group_pdf["value"].dropna(),
            "auto" if series == "difference" else 12,
        )
        assert bin_rows[0]["valid_reps"] == group_pdf["value"].count()
        if series == "difference":
            interval = intervals[experiment_id]
            assert (bin_rows[0]["observed"], group_pdf["value"].min()) == (
                interval["observed_diff"],
                interval["min_diff"],
            )


def test_funnel_requires_ordered_steps_on_same_day(spark, tmp_path):
    base_time = "2025-01-01 10:00"
    feed = [action(user, f"{base_time}:10") for user in (1, 2, 3, 4)] + [
        action(1, f"{base_time}:10", os="later in the alphabet")
    ]
    likes = [(1, 10), (2, 15), (2, 50), (3, 9), (5, 20)]
    feed += [action(user, f"{base_time}:{second:02}", "like") for user, second in likes]
    feed += [action(4, "2025-01-02", "like")]
    messages = [
        message(1, f"{base_time}:11", None),
        message(1, f"{base_time}:12.5", 2),
        message(2, f"{base_time}:14", 1),
    ]
    (row,) = reports.ordered_user_funnel(
        spark, add_files(tmp_path, feed=feed * 2, messages=messages)
    ).collect()
    assert row == (date(2025, 1, 1), "iOS", "ads", 4, 2, 1, 2.5, 2.5)


def test_experiments_conflict_when_dates_and_groups_overlap(spark, tmp_path):
    periods = [(1, 5, 1, 2), (5, 9, 2, 1), (1, 9, 3, 4), (6, 6, 1, 3), (8, 2, 1, 2)]
    catalog = [
        (n, None, date(2025, 1, start), date(2025, 1, end), *groups)
        for n, (start, end, *groups) in enumerate(periods)
    ]
    feed = [action(user, "2025-01-01", exp_group=1) for user in range(4)]
    data_dir = add_files(
        tmp_path, experiments=make_records("experiments", *catalog), feed=feed
    )
    rows = sorted(experiments.experiment_validity_check(spark, data_dir).collect())
    assert [row.clashes for row in rows] == [1, 2, 1, 2, 0]
    assert rows[0].split_p == pytest.approx(0.0455003) and not any(
        row.is_balanced for row in rows
    )


def test_diagnosis_deduplicates_events_and_reports_churn_after_one_week(
    spark, tmp_path
):
    catalog = make_records(
        "experiments", (1, None, date(2025, 1, 1), date(2025, 1, 1), 1, 2)
    )
    views = [(1, 1, 10), (1, 1, 10), (1, 1, 11), (2, 1, 10), (2, 2, 10), (3, None, 10)]
    feed = [
        action(user, f"2025-01-01 {hour}:00", post_id=post)
        for user, post, hour in views
    ]
    data_dir = add_files(
        tmp_path,
        experiments=catalog,
        feed=[*feed, action(1, "2025-01-08", None, exp_group=None)],
    )
    expected = {"experiment_id": 1, "exp_group": 1, "users": 3, "views": 4, "posts": 2}
    expected |= {"repeat_share": 0.25, "top_share": 0.75}
    assert_same_rows(
        experiments.recommender_diagnosis(spark, data_dir),
        [expected | {"gone_users": None}],
    )
    add_files(tmp_path, feed=[action(2, "2025-01-09")])
    assert_same_rows(
        experiments.recommender_diagnosis(spark, data_dir),
        [expected | {"gone_users": 2}],
    )
