from collections import Counter
from datetime import date
from unittest import mock

import pytest

from feedgauge.plans import loading
from feedgauge.sources.sinks import OutputTable, JobCheckpoint
from feedgauge.sources.tables import FEED, MESSAGES
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    at,
    list_data_files,
    fail_on_call,
    message,
    collect_dicts,
    make_records,
)


def stored(spark, output_dir, *tables):
    first_df, *other_dfs = (
        spark.read.parquet(str(output_dir / table)) for table in tables
    )
    return (
        first_df.unionByName(other_dfs[0], allowMissingColumns=True)
        if other_dfs
        else first_df
    )


def test_feed_load_is_idempotent_and_preserves_rows(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loading.feed_log_load(spark, awkward_dir, str(tmp_path))
    feed_df = FEED.read(spark, awkward_dir)
    assert_same_rows(
        stored(spark, tmp_path, "feed_events", "feed_quarantine").select(
            feed_df.columns
        ),
        feed_df,
    )
    assert {row.action for row in stored(spark, tmp_path, "feed_events").collect()} == {
        "view",
        "like",
    }


def test_interrupted_message_load_resumes_without_duplicates_or_rewrites(
    spark, awkward_dir, tmp_path
):
    with fail_on_call(JobCheckpoint, "record", 2, after=False), pytest.raises(
        InterruptedError
    ):
        loading.message_log_load(spark, awkward_dir, output=str(tmp_path))
    first_batch_files = {
        name for name in list_data_files(tmp_path) if "load_no=1" in name
    }
    loading.message_log_load(spark, awkward_dir, output=str(tmp_path))
    messages_df = MESSAGES.read(spark, awkward_dir)
    assert_same_rows(
        stored(spark, tmp_path, "message_events", "message_quarantine").select(
            messages_df.columns
        ),
        messages_df,
    )
    assert first_batch_files and first_batch_files < list_data_files(tmp_path)


def test_late_messages_load_by_event_date_and_open_batch_accepts_new_rows(
    spark, tmp_path
):
    def run_load():
        rows = loading.message_log_load(
            spark, str(tmp_path), output=str(tmp_path / "out")
        ).collect()
        return sorted(
            (row.load_no, str(row.event_date), row.loaded_rows) for row in rows
        )

    arrival_times = ["2024-10-31 23:59:59.999999", "2024-11-01"]
    add_files(
        tmp_path,
        messages=[
            message(1, "2024-10-31", 2, received_at=at(ts)) for ts in arrival_times
        ],
    )
    assert run_load() == [(1, "2024-10-31", 1), (2, "2024-10-31", 1)]
    arrival_times = ["2024-11-03", "2025-01-05"]
    add_files(
        tmp_path,
        messages=[
            message(1, "2024-10-31", 2, received_at=at(ts)) for ts in arrival_times
        ],
    )
    assert run_load() == [
        (1, "2024-10-31", 1),
        (2, "2024-10-31", 2),
        (4, "2024-10-31", 1),
    ]


def test_output_matches_source_after_changed_cutoffs_and_late_arriving_file(
    spark, tmp_path
):
    def load_and_verify(*cutoff_days):
        loading.message_log_load(
            spark,
            str(tmp_path),
            [date(2024, 11, day) for day in cutoff_days],
            str(tmp_path),
        )
        messages_df = MESSAGES.read(spark, tmp_path)
        assert_same_rows(
            stored(spark, tmp_path, "message_events", "message_quarantine").select(
                messages_df.columns
            ),
            messages_df,
        )

    add_files(
        tmp_path,
        messages=[
            message(1, f"2024-11-0{day}", receiver)
            for day in (1, 3, 5)
            for receiver in (2, None)
        ],
    )
    load_and_verify(2)
    load_and_verify(2, 4)
    last_batch_files = {
        name for name in list_data_files(tmp_path) if "load_no=3" in name
    }
    add_files(tmp_path, messages=[message(7, "2024-11-01 23:59", 2)])
    load_and_verify(2, 4)
    assert last_batch_files < list_data_files(tmp_path)
    load_and_verify(2)


def test_additional_cutoffs_do_not_increase_write_count(spark, tmp_path):
    data_dir = add_files(
        tmp_path, messages=[message(1, f"2024-11-0{day}", 2) for day in range(1, 8)]
    )
    with mock.patch.object(OutputTable, "replace_partitions") as mock_write:
        loading.message_log_load(
            spark, data_dir, [date(2024, 11, day) for day in range(2, 8)]
        )
    assert mock_write.call_count == 2


def test_feed_load_overwrites_only_partitions_in_date_range(spark, tmp_path):
    output = tmp_path / "out"
    feed = [
        action(1, f"2025-01-0{day}", action_type)
        for day in (1, 2)
        for action_type in ("view", "share")
    ]
    loading.feed_log_load(spark, add_files(tmp_path / "first", feed=feed), str(output))
    first_day_files = {name for name in list_data_files(output) if "2025-01-01" in name}
    corrected_dir = add_files(
        tmp_path / "second",
        feed=[action(1, f"2025-01-0{day}", "like") for day in (1, 2, 2)],
    )
    (summary,) = loading.feed_log_load(
        spark, corrected_dir, str(output), first_day=date(2025, 1, 2)
    ).collect()
    assert (summary.status, summary.row_count) == (
        "loaded",
        2,
    ) and first_day_files < list_data_files(output)
    rows = stored(spark, output, "feed_events", "feed_quarantine").collect()
    assert sorted((row.event_date.day, row.action) for row in rows) == [
        (1, "share"),
        (1, "view"),
        *[(2, "like")] * 2,
    ]


def format_export_line(row):
    fields = [row[name] for name in FEED.schema.names[:10]]
    fields[3] = f"{fields[3]:%Y-%m-%d %H:%M:%S}"
    return "\t".join(r"\N" if field is None else str(field) for field in fields)


def test_exported_events_round_trip_through_ingest(spark, awkward_dir, tmp_path):
    feed_df = (
        FEED.read(spark, awkward_dir)
        .filter("action IN ('view', 'like')")
        .drop("received_at", "event_date")
    )
    events = [
        {**row, "time": row["time"].replace(microsecond=0)}
        for row in collect_dicts(feed_df)
    ]
    lines = make_records(
        "exports",
        *[
            (line_no % 3, line_no, format_export_line(row))
            for line_no, row in enumerate(events)
        ],
    )
    loading.feed_export_ingest(spark, add_files(tmp_path, exports=lines), str(tmp_path))
    assert_same_rows(
        stored(spark, tmp_path, "export_events").select(feed_df.columns), events
    )


def test_redelivered_file_adds_only_new_lines(spark, tmp_path):
    # One valid line and one that is deliberately truncated.
    valid_line = "1\t2\tview\t2025-01-01 00:00:00\t0\t30\tiOS\tads\tAland\t1"
    truncated_line = "1\t2\tvi"
    first_delivery = make_records("exports", (1, 1, valid_line), (1, 2, truncated_line))
    for delivery in (
        first_delivery,
        first_delivery
        + make_records("exports", (1, 3, valid_line), (2, 1, valid_line)),
    ):
        loading.feed_export_ingest(
            spark, add_files(tmp_path, exports=delivery), str(tmp_path)
        )
    rows = stored(spark, tmp_path, "export_events", "export_quarantine").collect()
    assert Counter((row.file_id, row.line_no) for row in rows) == dict.fromkeys(
        [(1, 1), (1, 2), (1, 3), (2, 1)], 1
    )
    assert [(row.raw_line, row.status) for row in rows if row.status] == [
        (truncated_line, "field_count")
    ]
