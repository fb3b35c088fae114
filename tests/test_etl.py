import os
from datetime import date

import pytest

from feedgauge.operators import activity
from feedgauge.operators.events import app_events
from feedgauge.plans import etl
from feedgauge.sources.sinks import DailyTable, open_metrics_table
from feedgauge.sources.tables import read_logs
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    at,
    list_data_files,
    fail_on_call,
    collect_by_key,
    message,
    collect_dicts,
)


def test_user_activity_counts_received_messages_only_for_senders(spark, tmp_path):
    pairs = [(1, 2), (1, 2), (1, 3), (2, 1), (4, 2), (5, None), (5, 5)]
    messages = [message(sender, "2025-01-10", receiver) for sender, receiver in pairs]
    data_dir = add_files(tmp_path, messages=messages, feed=[action(3, "2025-01-10")])

    def collect_measures(df):
        return {
            user: [row[m] for m in activity.MESSAGE_MEASURES]
            for user, row in collect_by_key(df, "user_id").items()
        }

    sender_measures = {
        1: [3, 2, 1, 1],
        2: [1, 1, 3, 2],
        4: [1, 1, 0, 0],
        5: [1, 1, 1, 1],
    }
    assert collect_measures(etl.user_activity_daily(spark, data_dir)) == {
        **sender_measures,
        3: [0, 0, 0, 0],
    }
    assert collect_measures(etl.user_messages_daily(spark, data_dir)) == {
        **sender_measures,
        3: [0, 0, 1, 1],
    }


def test_daily_slices_match_slices_from_user_activity(spark, awkward_dir):
    events_df = app_events(*read_logs(spark, awkward_dir))
    assert_same_rows(
        activity.daily_slices(events_df),
        activity.dimension_slices(activity.user_activity(events_df)),
    )


def test_daily_etl_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    earlier_rows = collect_dicts(
        etl.daily_etl(spark, awkward_dir, date(2025, 1, 10), str(tmp_path))
    )
    earlier_files = list_data_files(tmp_path)
    for _ in range(2):
        loaded_rows = collect_dicts(
            etl.daily_etl(spark, awkward_dir, date(2025, 1, 11), str(tmp_path))
        )
    assert earlier_rows and loaded_rows and earlier_files < list_data_files(tmp_path)
    assert_same_rows(
        open_metrics_table(spark, str(tmp_path)).read(), earlier_rows + loaded_rows
    )


def test_interrupted_backfill_resumes_from_unfinished_days(
    spark, awkward_dir, tmp_path
):
    def run_backfill(target):
        return etl.etl_backfill(
            spark,
            awkward_dir,
            date(2024, 10, 18),
            date(2024, 10, 26),
            target,
            days_per_step=3,
        )

    with fail_on_call(DailyTable, "replace_days", 2), pytest.raises(InterruptedError):
        run_backfill(str(tmp_path))
    completed_files = {
        name for name in list_data_files(tmp_path) if name < "event_date=2024-10-21"
    }
    assert_same_rows(run_backfill(str(tmp_path)), run_backfill(None))
    assert len(completed_files) == 3 and completed_files < list_data_files(tmp_path)


def test_new_backfill_id_reprocesses_completed_days(spark, tmp_path):
    def backfill_and_collect_views(**options):
        metrics_df = etl.etl_backfill(
            spark, str(tmp_path), target=str(tmp_path / "target"), **options
        )
        return {row.views for row in metrics_df.collect()}

    add_files(tmp_path, feed=[action(1, "2025-01-02")])
    assert backfill_and_collect_views() == {1}
    add_files(tmp_path, feed=[action(1, "2025-01-02")])
    assert backfill_and_collect_views() == {1}
    assert backfill_and_collect_views(backfill_id="second") == {2}


def test_upsert_is_idempotent_and_does_not_modify_source(spark, awkward_dir, tmp_path):
    source_files = list_data_files(awkward_dir)
    first_run_rows = collect_dicts(
        etl.metrics_table_upsert(spark, awkward_dir, target=str(tmp_path))
    )
    assert_same_rows(
        etl.metrics_table_upsert(spark, awkward_dir, target=str(tmp_path)),
        first_run_rows,
    )
    assert date(2025, 1, 7) not in {row["event_date"] for row in first_run_rows}
    assert list_data_files(awkward_dir) == source_files


def test_published_table_includes_new_partitions_when_queried_by_name(
    spark, awkward_dir, tmp_path
):
    target = os.path.relpath(tmp_path / "a b")
    for run_date in (date(2025, 1, 10), date(2025, 1, 11)):
        etl.metrics_table_publish(
            spark, awkward_dir, run_date, target, name="published"
        )
    assert {
        row.event_date.day for row in spark.sql("SELECT * FROM published").collect()
    } == {9, 10}


def test_restatement_rewrites_only_days_with_late_arriving_rows(spark, tmp_path):
    target = str(tmp_path / "target")
    data_dir = add_files(
        tmp_path, feed=[action(1, "2025-01-01"), action(1, "2025-01-02")]
    )
    etl.etl_backfill(spark, data_dir, target=target)
    event_before_cutoff = action(
        2, "2025-01-01 23:00", received_at=at("2025-01-02 15:59:59.999999")
    )
    event_at_cutoff = action(2, "2025-01-02 01:00", received_at=at("2025-01-03 16:00"))
    add_files(tmp_path, feed=[event_before_cutoff, event_at_cutoff])
    for _ in range(2):
        (restated,) = etl.late_day_restatement(spark, data_dir, target).collect()
        assert (restated.event_date, restated.views_before, restated.views_after) == (
            date(2025, 1, 2),
            1,
            2,
        )
        stored_rows = (
            open_metrics_table(spark, target)
            .read()
            .filter("dimension = 'os'")
            .collect()
        )
        assert sorted((row.event_date.day, row.views) for row in stored_rows) == [
            (1, 1),
            (2, 2),
        ]


def test_restated_partition_is_rewritten_only_when_new_rows_arrive(spark, tmp_path):
    def run_restatement(*days):
        late_events = [
            action(1, f"2025-01-0{day}", received_at=at("2025-01-09")) for day in days
        ]
        rows = etl.late_day_restatement(
            spark, add_files(tmp_path, feed=late_events), str(tmp_path / "target")
        ).collect()
        return sorted(row.views_after for row in rows), list_data_files(
            tmp_path / "target"
        )

    views, files = run_restatement(1, 2)
    assert run_restatement() == (views, files)
    views, later_files = run_restatement(2)
    assert views == [1, 2] and [name.split("/")[0] for name in files & later_files] == [
        "event_date=2025-01-01"
    ]


def test_fill_repopulates_partition_emptied_by_upsert(spark, tmp_path):
    day = date(2025, 1, 2)
    target = str(tmp_path / "target")
    etl.metrics_table_upsert(
        spark,
        add_files(tmp_path / "a", feed=[action(1, "2025-01-02")]),
        day,
        day,
        target,
    )
    assert etl.metrics_table_upsert(
        spark, add_files(tmp_path / "b"), day, day, target
    ).isEmpty()
    assert (
        etl.metrics_table_fill(spark, str(tmp_path / "a"), target=target).count() == 3
    )


def test_receiver_slices_use_latest_attributes_and_rerun_preserves_other_partitions(
    spark, tmp_path
):
    feed = [
        action(2, "2025-01-01", os="old"),
        action(2, "2025-01-02 23:00", os="new"),
        action(3, "2025-01-09"),
    ]
    messages = [
        message(1, f"2025-01-0{day}", receiver)
        for day in (1, 2, 3)
        for receiver in (1, 2, 2, 3)
    ]
    data_dir = add_files(tmp_path, feed=feed, messages=messages)
    target = str(tmp_path / "target")
    assert (
        etl.receiver_slices(spark, data_dir, target)
        .filter("dimension_value = 'old'")
        .count()
        == 1
    )
    first_day_files = {name for name in list_data_files(target) if "2025-01-01" in name}
    slices_df = etl.receiver_slices(
        spark, data_dir, target, first_day=date(2025, 1, 3)
    ).filter("dimension = 'os'")
    assert {row[2]: row[3:] for row in slices_df.collect()} == {
        "iOS": (1, 1, 1, 0, 0),
        "new": (1, 2, 1, 1, 2),
        None: (1, 1, 1, 1, 1),
    }
    assert (
        len(first_day_files) == 2
        and first_day_files < list_data_files(target)
        and len(list_data_files(target)) == 6
    )


def test_audit_classifies_each_status(spark, tmp_path):
    def make_metrics_row(day, views):
        measures = dict.fromkeys(activity.SLICE_MEASURES, 0) | {"views": views}
        return {
            "event_date": date(2025, 1, day),
            "dimension": "os",
            "dimension_value": None,
            **measures,
        }

    data_dir = add_files(
        tmp_path,
        feed=[action(1, f"2025-01-0{day}") for day in (1, 2, 3, 4)],
        metrics=[
            make_metrics_row(1, 1),
            make_metrics_row(2, 5),
            make_metrics_row(3, 1),
            make_metrics_row(3, 1),
            make_metrics_row(5, 0),
        ],
    )
    audit_df = (
        etl.metrics_table_audit(spark, data_dir)
        .filter("dimension = 'os'")
        .orderBy("event_date")
    )
    assert [row.status for row in audit_df.collect()] == [
        "ok",
        "mismatch",
        "repeated",
        "missing",
        "no_log",
    ]
