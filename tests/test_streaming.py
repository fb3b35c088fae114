import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from feedgauge.catalog import restatement
from feedgauge.functions.messages import alert_text
from feedgauge.plans import experiments_sql, streams
from feedgauge.plans.common_sql import WITH_LOGS, points_with_bands
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.sinks import OutputTable
from feedgauge.sources.tables import LONG, TEXT, columns
from feedgauge.streaming.activity import DailyMetrics, SameDaySenders
from feedgauge.streaming.experiments import ExperimentMetrics
from feedgauge.streaming.exports import ExportLanding
from feedgauge.streaming.ledger import AggregateStateTable
from feedgauge.streaming.monitoring import AlertMonitor, BoundedLateness, BucketMetrics
from tests.awkward import generate_edge_case_tables
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    at,
    list_data_files,
    query_duckdb_rows,
    fail_on_call,
    collect_by_key,
    message,
)

STREAMED_TABLES = ("feed", "messages", "exports")
VIEWS = {
    streams.stream_metrics_15m: BucketMetrics,
    streams.stream_late_data: BoundedLateness,
    streams.stream_alerts: AlertMonitor,
    streams.stream_daily_metrics: DailyMetrics,
    streams.stream_same_day_senders: SameDaySenders,
    streams.stream_experiment_totals: ExperimentMetrics,
    streams.stream_export_ingest: ExportLanding,
}


def is_in_busy_period(event_time):
    return at("2024-10-22") < event_time < at("2024-10-28") or event_time > at(
        "2025-01-09"
    )


@pytest.fixture(scope="module")
def tables():
    """Return the edge-case tables with the logs filtered to the busy weeks, so each batch touches fewer days."""
    rows = generate_edge_case_tables()
    for log in ("feed", "messages"):
        rows[log] = [r for r in rows[log] if is_in_busy_period(r["time"])]
    return rows


def assert_outbox_matches_alerts(view):
    expected_df = view.result().select(
        col("metric").alias("subject"), "ts", alert_text().alias("message")
    )
    assert_same_rows(view.outbox.messages().drop("topic"), expected_df)


def check_side_tables(view, data_dir):
    if isinstance(view, BoundedLateness):
        late_events_sql = (
            f"{WITH_LOGS} SELECT * FROM feed WHERE received_at::DATE >= event_date + 2"
        )
        assert_same_rows(
            view.dropped.read().drop("batch_id"),
            query_duckdb_rows(late_events_sql, data_dir),
        )
    if isinstance(view, AlertMonitor):
        assert_outbox_matches_alerts(view)
    if isinstance(view, ExperimentMetrics):
        units_df = view.units().select(
            "experiment_id", "exp_group", "user_id", "views", "likes", "ctr"
        )
        assert_same_rows(
            units_df, query_duckdb_rows(experiments_sql.USER_CTR, data_dir)
        )
    if isinstance(view, ExportLanding):
        ingested_df = view.landing.read().union(view.quarantine.read()).drop("batch_id")
        assert_same_rows(
            ingested_df,
            query_duckdb_rows("SELECT DISTINCT * FROM feed_exports", data_dir),
        )


@pytest.mark.parametrize("job", VIEWS)
def test_stream_matches_batch_after_out_of_order_data_and_crash_recovery(
    spark, tables, tmp_path, job
):
    data_dir = add_files(tmp_path / "data", experiments=tables["experiments"])
    output_dir = str(tmp_path / "out")

    def write_batch(batch_index):
        add_files(
            tmp_path / "data",
            **{name: tables[name][batch_index::3] for name in STREAMED_TABLES},
        )

    write_batch(0)
    job(spark, data_dir, output_dir)
    write_batch(1)
    write_batch(2)
    with fail_on_call(VIEWS[job], "update", 1), pytest.raises(StreamingQueryException):
        job(spark, data_dir, output_dir, files_per_batch=1)
    expected = query_duckdb_rows(restatement(job), data_dir)
    assert expected
    assert_same_rows(job(spark, data_dir, output_dir, files_per_batch=1), expected)
    check_side_tables(
        VIEWS[job](
            spark, output_dir, *([None] if VIEWS[job] is ExperimentMetrics else [])
        ),
        data_dir,
    )


def test_state_table_handles_replayed_and_empty_batches(spark, tmp_path):
    state_table = AggregateStateTable(
        spark, str(tmp_path), columns(name=TEXT, n=LONG), ["name"]
    )
    for batch_id, names in [
        (0, "ab"),
        (0, "ab"),
        (1, "a"),
        (2, "ab"),
        (2, "ab"),
        (3, "b"),
        (4, "a"),
        (5, ""),
    ]:
        state_table.add(
            spark.createDataFrame(
                [(name, 10**batch_id) for name in names], "name string, n long"
            ),
            batch_id,
        )
    assert sorted(state_table.read().collect()) == [("a", 10_111), ("b", 1_101)]
    with pytest.raises(RuntimeError, match="does not hold the batches"):
        state_table.add(state_table.read(), 9)


def test_state_reads_per_batch_do_not_grow_linearly_with_batch_count(
    spark, tmp_path, monkeypatch
):
    folder_counts = []
    read_folders = OutputTable.read_folders
    monkeypatch.setattr(
        OutputTable,
        "read_folders",
        lambda *args: folder_counts.append(len(args[1])) or read_folders(*args),
    )
    state_table = AggregateStateTable(
        spark, str(tmp_path), columns(day=LONG, user=LONG, n=LONG), ["day", "user"]
    )
    for batch_id in range(20):
        # Ten users overlap with the previous batch, and ten are new.
        batch_df = spark.range(10 * batch_id, 10 * batch_id + 20, numPartitions=1)
        with state_table.adding(
            batch_df.selectExpr("1L AS day", "id AS user", "1L AS n"), batch_id
        ) as change:
            assert change.before(["day", "user"]).count() == (10 if batch_id else 0)
    assert max(folder_counts) == 4 and len(list_data_files(tmp_path)) == 5
    assert dict(state_table.read().groupBy("n").count().collect()) == {1: 20, 2: 190}


def make_quarter_hour_feed(view_counts, day="2025-01-02"):
    """Build feed events with the given number of views per 15-minute bucket, starting at midnight."""
    return [
        action(1, at(day) + timedelta(minutes=15 * bucket))
        for bucket, n in enumerate(view_counts)
        for _ in range(n)
    ]


def test_out_of_order_backlog_does_not_alert_on_incomplete_bucket(spark, tmp_path):
    add_files(tmp_path, feed=make_quarter_hour_feed([5, 5, 5, 5, 5, 5, 1, 5, 30, 5]))
    data_dir = add_files(
        tmp_path, feed=make_quarter_hour_feed([5, 5, 5, 5, 5, 5, 9, 5, 30, 5])
    )
    alerts_df = streams.stream_alerts(
        spark, data_dir, str(tmp_path / "out"), files_per_batch=1
    )
    (posted_alert,) = (
        AlertMonitor(spark, str(tmp_path / "out")).outbox.revisions().collect()
    )
    assert [(row.metric, row.value) for row in alerts_df.collect()] == [
        ("views", 60)
    ] and "60.00" in posted_alert.message


def test_late_file_revises_alerts_and_new_day_preserves_earlier_partitions(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    view = AlertMonitor(spark, str(output_dir))

    def process_batch(feed):
        streams.stream_alerts(spark, add_files(tmp_path, feed=feed), str(output_dir))
        assert_outbox_matches_alerts(view)
        return sorted(row.value for row in view.result().collect())

    assert process_batch(
        make_quarter_hour_feed([5, 5, 5, 5, 5, 5, 1, 5, 30, 5])
        + make_quarter_hour_feed([5], "2025-01-03")
    ) == [1, 30]
    assert process_batch(make_quarter_hour_feed([0, 0, 0, 0, 0, 0, 4, 0, 1])) == [31]
    assert sorted(row.revision for row in view.outbox.revisions().collect()) == [
        1,
        1,
        2,
        2,
    ]
    first_day_files = {
        path for path in list_data_files(output_dir) if "event_date=2025-01-02" in path
    }
    assert process_batch(make_quarter_hour_feed([0, 50, 5], "2025-01-03")) == [31, 50]
    assert first_day_files < list_data_files(output_dir)


def test_batch_rewrites_only_affected_partitions(spark, tmp_path):
    output_dir = tmp_path / "out"
    data_dir = add_files(
        tmp_path, feed=[action(1, "2025-01-01"), action(1, "2025-01-02")]
    )
    streams.stream_daily_metrics(spark, data_dir, str(output_dir))
    original_files = list_data_files(output_dir / "user_metrics_daily")
    add_files(tmp_path, messages=[message(1, "2025-01-02", 1)])
    streams.stream_daily_metrics(spark, data_dir, str(output_dir))
    unchanged_files = original_files & list_data_files(
        output_dir / "user_metrics_daily"
    )
    assert [path.split("/")[0] for path in unchanged_files] == ["event_date=2025-01-01"]


def split_logs_by_time(tables, time_column):
    """Split both logs into three batches at two fixed cutoffs on the given time column."""
    boundaries = [
        at("2000-01-01"),
        at("2024-10-25 13:07"),
        at("2025-01-10 08:52"),
        at("2100-01-01"),
    ]
    return [
        {
            log: [row for row in tables[log] if start <= row[time_column] < end]
            for log in ("feed", "messages")
        }
        for start, end in zip(boundaries, boundaries[1:])
    ]


def test_alerts_are_posted_exactly_once_across_restarts(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    for batch in split_logs_by_time(tables, "received_at"):
        data_dir = add_files(tmp_path, **batch)
        with fail_on_call(AlertMonitor, "update", 1), pytest.raises(
            StreamingQueryException
        ):
            streams.stream_alerts(spark, data_dir, output_dir)
        alerts = collect_by_key(
            streams.stream_alerts(spark, data_dir, output_dir), "metric", "ts"
        )
        assert (
            alerts
            and collect_by_key(
                AlertMonitor(spark, output_dir).outbox.messages(), "subject", "ts"
            ).keys()
            == alerts.keys()
        )


def test_live_alerts_preserve_history_across_restarts(spark, tables, tmp_path):
    for batch in split_logs_by_time(tables, "time"):
        data_dir = add_files(tmp_path, **batch)
        alerts_df = streams.live_alerts(spark, data_dir, output=str(tmp_path / "out"))
    assert_same_rows(
        alerts_df, query_duckdb_rows(restatement(streams.live_alerts), data_dir)
    )
    outbox_df = Outbox(spark, str(tmp_path / "out" / "outbox")).messages()
    assert (
        collect_by_key(outbox_df, "subject", "ts").keys()
        == collect_by_key(alerts_df, "metric", "ts").keys()
    )


def test_live_bucket_is_emitted_after_watermark_and_ignores_late_events(
    spark, tmp_path
):
    def process_batch(*minutes):
        feed = [
            action(minute, at("2025-01-01") + timedelta(minutes=minute))
            for minute in minutes
        ]
        buckets_df = streams.live_buckets(
            spark, add_files(tmp_path, feed=feed), "10 minutes", str(tmp_path / "out")
        )
        return {
            ts.minute: row["users"]
            for ts, row in collect_by_key(buckets_df, "ts").items()
        }

    assert process_batch(1, 20) == {}
    assert process_batch(2, 2, 26) == {0: 2}
    assert process_batch(3, 45) == {0: 2, 15: 2}
    (drop_counts,) = spark.read.parquet(str(tmp_path / "out" / "losses")).collect()
    assert (drop_counts.late_rows, drop_counts.ahead_rows) == (1, 0)


def test_live_buckets_keep_valid_events_despite_faster_source_or_future_timestamp(
    spark, tmp_path
):
    feed = make_quarter_hour_feed([2] * 12)
    feed.insert(3, action(2, "2030-01-01", received_at=feed[3]["time"]))
    data_dir = add_files(
        tmp_path,
        messages=[message(1, f"2025-01-0{day}", 2) for day in (2, 9)],
        feed=feed[:9],
    )
    for batch in (feed[9:17], feed[17:]):
        time.sleep(0.05)
        add_files(tmp_path, feed=batch)
    buckets_df = streams.live_buckets(
        spark, data_dir, output=str(tmp_path / "out"), files_per_batch=1
    )
    assert_same_rows(
        buckets_df, query_duckdb_rows(restatement(streams.live_buckets), data_dir)
    )
    assert buckets_df.filter("views = 2").count() == 10
    (drop_counts,) = spark.read.parquet(str(tmp_path / "out" / "losses")).collect()
    assert (drop_counts.late_rows, drop_counts.ahead_rows) == (0, 1)


def test_live_alerts_support_processing_time_trigger_and_custom_rule(spark, tmp_path):
    data_dir = add_files(
        tmp_path, feed=make_quarter_hour_feed([4, 5, 6, 8, 6, 5, 1, 5, 5])
    )
    output_dir = str(tmp_path / "out")
    expected = query_duckdb_rows(
        restatement(streams.live_alerts).replace(
            points_with_bands(), points_with_bands(width=1, history=3)
        ),
        data_dir,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.live_alerts,
            spark,
            data_dir,
            output=output_dir,
            every="1 second",
            width=1,
            history=3,
        )
        deadline = time.monotonic() + 180
        first_commit = tmp_path / "out/_checkpoint/commits/0"
        while (
            not future.done()
            and time.monotonic() < deadline
            and not first_commit.exists()
        ):
            time.sleep(0.2)
        for _ in range(2):
            for query in spark.streams.active:
                query.processAllAvailable()
        for query in spark.streams.active:
            query.stop()
        assert expected
        assert_same_rows(future.result(), expected)
