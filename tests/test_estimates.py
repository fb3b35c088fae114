from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from feedgauge.functions.dates import utc_date
from feedgauge.operators import audience, sketches
from feedgauge.operators.events import app_events
from feedgauge.plans import estimates
from feedgauge.plans.common_sql import CTR, WITH_LOGS
from feedgauge.sources.tables import read_logs
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    list_data_files,
    query_duckdb_rows,
    collect_by_key,
)


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def crowd(spark):
    """Enough users to put the sketches in estimation mode: 300,000 per day, with 100,000 active on both days."""
    return spark.range(600_000).select(
        expr("id - 100000 * (id DIV 300000)").alias("user_id"),
        utc_date(timestamp_seconds(expr("id DIV 300000") * 86_400)).alias("event_date"),
        lit("view").alias("action"),
        lit("Aland").alias("country"),
        (col("id") < 300_000).cast("long").alias("feed_rows"),
        (col("id") >= 300_000).cast("long").alias("message_rows"),
    )


def test_high_cardinality_dau_estimate_ignores_order_and_duplicates(crowd):
    estimate_df = sketches.estimate_daily_users(crowd)
    assert [row.dau for row in estimate_df.collect()] == [close_to(300_000)] * 2
    shuffled_df = crowd.union(crowd).repartition(7, F.hash("user_id"))
    assert_same_rows(
        sketches.estimate_daily_users(shuffled_df).drop("actions"),
        estimate_df.drop("actions"),
    )


def test_high_cardinality_overlap_and_rollup_are_within_tolerance(crowd):
    assert list(sketches.estimate_monthly_overlap(crowd).first()[1:]) == close_to(
        [300_000, 300_000, 500_000, 100_000]
    )
    assert [
        row.users for row in sketches.roll_up(sketches.daily_summaries(crowd)).collect()
    ] == [close_to(500_000)] * 6


def test_approx_daily_users_is_within_tolerance(spark, each_data_dir):
    sql = f"""{WITH_LOGS}
        SELECT event_date, count(DISTINCT user_id) AS dau, count(action) AS actions FROM feed GROUP BY 1"""
    exact = collect_by_key(query_duckdb_rows(sql, each_data_dir), "event_date")
    estimated = collect_by_key(
        estimates.approx_daily_users(spark, each_data_dir), "event_date"
    )
    assert estimated == {
        day: {**row, "dau": close_to(row["dau"])} for day, row in exact.items()
    }


def test_approx_monthly_overlap_is_within_tolerance(spark, each_data_dir):
    exact = collect_by_key(
        audience.users_by_service(
            app_events(*read_logs(spark, each_data_dir)), "month"
        ),
        "event_date",
    )
    estimated = collect_by_key(
        estimates.approx_audience_overlap(spark, each_data_dir), "month_start"
    )
    assert estimated.keys() == exact.keys()
    for month, row in exact.items():
        row["all_users"] = row["feed_users"] + row["message_only"]
        for name in ("feed_users", "message_users", "all_users", "both_services"):
            assert estimated[month][name] == close_to(row[name])


def test_approx_active_user_rollup_is_within_tolerance(spark, each_data_dir):
    key_cols = ("grain", "period_start", "all_countries", "country")
    sql = f"""{WITH_LOGS}
        SELECT grain, period_start, grouping(country) = 1 AS all_countries, country, count(*) AS row_count,
               count(DISTINCT user_id) AS users
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
                     unnest([date_trunc('week', time), date_trunc('month', time), NULL])::DATE AS period_start
              FROM logs)
        GROUP BY grain, period_start, ROLLUP (country)"""
    exact = collect_by_key(query_duckdb_rows(sql, each_data_dir), *key_cols)
    estimated = collect_by_key(
        estimates.approx_active_user_rollup(spark, each_data_dir), *key_cols
    )
    assert estimated == {
        key: {**row, "users": close_to(row["users"])} for key, row in exact.items()
    }


def test_incremental_rollup_adds_day_without_reprocessing_other_days(spark, tmp_path):
    output = str(tmp_path / "out")
    day = date(2025, 1, 2)
    old_log_dir = add_files(
        tmp_path / "old", feed=[action(1, "2025-01-01"), action(2, "2025-01-01")]
    )
    estimates.approx_active_user_rollup(spark, old_log_dir, output=output)
    old_files = list_data_files(output)
    new_log_dir = add_files(
        tmp_path / "new", feed=[action(2, "2025-01-02"), action(3, "2025-01-02")]
    )
    for _ in range(2):
        rollup_df = estimates.approx_active_user_rollup(
            spark, new_log_dir, day, day, output
        )
        assert {(row.row_count, row.users) for row in rollup_df.collect()} == {(4, 3)}
    assert old_files < list_data_files(output)


def test_ctr_quantiles_are_observed_values_within_rank_tolerance(spark, each_data_dir):
    sql = f"""{WITH_LOGS} SELECT event_date, list(ctr) AS sample
        FROM (SELECT event_date, {CTR} AS ctr FROM feed GROUP BY event_date, user_id)
        WHERE ctr IS NOT NULL GROUP BY 1"""
    exact = collect_by_key(query_duckdb_rows(sql, each_data_dir), "event_date")
    estimated = collect_by_key(
        estimates.approx_ctr_quantiles(spark, each_data_dir), "event_date", "percentile"
    )
    assert set(estimated) == {
        (day, percentile) for day in exact for percentile in (25, 50, 75, 90)
    }
    for (day, percentile), row in estimated.items():
        sample = exact[day]["sample"]
        assert row["users"] == len(sample) and row["ctr"] in sample
        assert (
            sum(value < row["ctr"] for value in sample)
            <= (percentile + 1) / 100 * len(sample) + 1
        )
        assert (
            sum(value <= row["ctr"] for value in sample)
            >= (percentile - 1) / 100 * len(sample) - 1
        )
