from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.functions.dates import on_days
from feedgauge.plans.adhoc import sql_template_query
from feedgauge.plans.etl import daily_etl
from feedgauge.plans.streams import stream_daily_metrics
from feedgauge.sources.sinks import (
    DailyTable,
    JobCheckpoint,
    open_metrics_table,
    materialize_table,
)
from feedgauge.sources.tables import (
    DATE,
    FEED,
    LONG,
    USER_METRICS,
    SchemaMismatch,
    columns,
)
from feedgauge.streaming.runner import append_to_files
from tests.support import action, add_files, make_df, message

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


@pytest.mark.parametrize(
    "change, complaint",
    [
        (lambda df: df.drop("action"), "action is missing"),
        (
            lambda df: df.withColumn("user_id", lit("x")),
            "user_id is string, not bigint",
        ),
        (
            lambda df: df.withColumn("age", col("age").cast("long")),
            "age is bigint, not int",
        ),
    ],
)
def test_batch_and_stream_readers_reject_schema_mismatch(
    spark, awkward_dir, tmp_path, change, complaint
):
    change(FEED.read(spark, awkward_dir)).write.parquet(FEED.location(tmp_path))
    for read in (FEED.read, FEED.stream):
        with pytest.raises(SchemaMismatch, match=complaint):
            read(spark, tmp_path)


def add_file_without_column(directory, column, file_stem):
    table = pa.Table.from_pylist(
        [action(2, "2025-01-10")], to_arrow_schema(FEED.schema)
    )
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.drop_columns([column] if column else []),
        directory / f"{file_stem}.parquet",
    )


@pytest.mark.parametrize("column", ["action", "time", "age", "post_id"])
def test_missing_column_in_any_file_fails_jobs_before_writing(spark, tmp_path, column):
    data_dir = add_files(
        tmp_path, feed=[action(1, "2025-01-10", None, age=None, post_id=None)]
    )
    add_file_without_column(tmp_path / "feed_actions.parquet", column, "z")
    for job, output_param in ((daily_etl, "target"), (stream_daily_metrics, "output")):
        with pytest.raises(SchemaMismatch, match=f"z.parquet: {column} is missing"):
            job(spark, data_dir, **{output_param: str(tmp_path / "out")})
    assert not (tmp_path / "out").exists()


def test_reader_rejects_type_mismatch_in_any_file(spark, tmp_path):
    data_dir = add_files(tmp_path, feed=[action(1, "2025-01-10")])
    invalid_table = (
        pq.read_table(FEED.location(data_dir))
        .drop_columns(["age"])
        .append_column("age", [["thirty"]])
    )
    pq.write_table(invalid_table, tmp_path / "feed_actions.parquet" / "z.parquet")
    with pytest.raises(Exception, match=r"(?s)TYPE_MISMATCH.*age"):
        FEED.read(spark, data_dir)


def test_stream_fails_on_new_file_with_missing_column(spark, tmp_path):
    stream_df = FEED.stream(spark, add_files(tmp_path, feed=[action(1, "2025-01-10")]))
    add_file_without_column(tmp_path / "feed_actions.parquet", "action", "z")
    with pytest.raises(StreamingQueryException, match="action is missing"):
        append_to_files(stream_df, str(tmp_path / "out")).awaitTermination()


def test_schema_validation_skips_pruned_partitions(spark, tmp_path):
    for day, column in ((10, None), (11, "time")):
        add_file_without_column(
            tmp_path / "feed_actions.parquet" / f"event_date=2025-01-{day}",
            column,
            "part",
        )
    assert FEED.read(spark, tmp_path, on_days([date(2025, 1, 10)])).count() == 1
    with pytest.raises(SchemaMismatch, match="time is missing"):
        FEED.read(spark, tmp_path, on_days([date(2025, 1, 11)]))


def test_reader_ignores_extra_columns_and_column_order(spark, awkward_dir, tmp_path):
    feed_df = FEED.read(spark, awkward_dir)
    feed_df.select(lit(1).alias("extra"), *reversed(FEED.schema.names)).write.parquet(
        FEED.location(tmp_path)
    )
    assert FEED.read(spark, tmp_path).exceptAll(feed_df).isEmpty()


def test_replace_days_overwrites_only_listed_partitions_even_without_new_rows(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path), columns(event_date=DATE, n=LONG))
    table.append(
        make_df(spark, event_date=[MONDAY, TUESDAY, TUESDAY, WEDNESDAY], n=[1, 2, 2, 3])
    )
    for _ in range(2):
        table.replace_days(
            make_df(spark, event_date=[MONDAY, WEDNESDAY], n=[10, 30]),
            [TUESDAY, WEDNESDAY],
        )
        table.create()
        assert sorted(table.read().collect()) == [(MONDAY, 1), (WEDNESDAY, 30)]


@pytest.mark.parametrize(
    "write, complaint",
    [
        (lambda df: df.write, "not organised by event_date"),
        (
            lambda df: df.drop("likes").write.partitionBy("event_date"),
            "likes is missing",
        ),
        (
            lambda df: df.withColumn("note", lit("x")).write.partitionBy("event_date"),
            "unexpected columns note",
        ),
    ],
)
def test_daily_etl_rejects_target_with_wrong_schema_or_partitioning(
    spark, awkward_dir, tmp_path, write, complaint
):
    target = str(tmp_path / "target")
    write(USER_METRICS.read(spark, awkward_dir)).parquet(target)
    with pytest.raises(SchemaMismatch, match=complaint):
        daily_etl(spark, awkward_dir, target=target)


def test_new_metrics_table_is_empty_with_expected_schema(spark, tmp_path):
    metrics_df = open_metrics_table(spark, str(tmp_path / "new")).read()
    assert (
        (tmp_path / "new").is_dir()
        and metrics_df.isEmpty()
        and metrics_df.schema == USER_METRICS.schema
    )


def test_materialize_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    materialize_table(spark.range(5), str(tmp_path), "numbers")
    assert materialize_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_checkpoints_are_isolated_per_job(spark, tmp_path):
    JobCheckpoint(spark, str(tmp_path), "first").record([MONDAY, "x"])
    assert JobCheckpoint(spark, str(tmp_path), "first").finished() == {
        "2025-01-06",
        "x",
    }
    assert JobCheckpoint(spark, str(tmp_path), "second").finished() == set()


def test_sql_template_binds_parameters_and_preserves_other_braces(spark, tmp_path):
    data_dir = add_files(
        tmp_path,
        feed=[
            action(1, "2025-01-01", os="aa"),
            action(2, "2025-01-01", os="it's {db}"),
        ],
    )
    sql = "SELECT feed_actions.user_id FROM {db}.feed_actions WHERE os = :os OR os RLIKE '^b{2}$'"

    def query_user_ids(os):
        return [
            row.user_id
            for row in sql_template_query(spark, data_dir, sql, {"os": os}).collect()
        ]

    assert query_user_ids("it's {db}") == [2]
    # Simulated SQL injection attempt.
    assert query_user_ids("x' OR '1' = '1") == []
    assert not spark.catalog.tableExists("global_temp.feed_actions")


def test_custom_sql_preserves_quoted_placeholders_and_has_no_default_dates(
    spark, empty_dir
):
    sql = r"""SELECT 'it\'s {db}', "{db}", r'\', count(*) AS `{db}` -- it's a comment
        FROM /* don't */ {db}.feed_actions"""
    assert sql_template_query(spark, empty_dir, sql).first() == (
        "it's {db}",
        "{db}",
        "\\",
        0,
    )
    with pytest.raises(AnalysisException, match="first_day"):
        sql_template_query(spark, empty_dir, "SELECT :first_day")


def test_sql_table_locations_can_be_overridden(spark, tmp_path):
    data_dir = add_files(tmp_path / "a")
    other_dir = add_files(tmp_path / "b", messages=[message(1, "2025-01-01", 2)])
    locations = {"message_actions": f"{other_dir}/message_actions.parquet"}
    assert (
        sql_template_query(
            spark, data_dir, "SELECT * FROM {db}.message_actions", locations=locations
        ).count()
        == 1
    )
