"""Physical plan checks for performance issues that run times on small tables would not reveal."""

import re
from datetime import date

import pytest

from feedgauge.catalog import discover_jobs
from feedgauge.functions.dates import date_range, day_start
from feedgauge.operators import joins
from feedgauge.session import distinct_values
from feedgauge.sources.tables import FEED
from tests.support import make_df


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job, data_dir=sample_dir, **options):
        discover_jobs()[job](spark, data_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_feed_scans(plan):
    """Return the pushed-down filters and the columns read for each feed scan in the plan."""
    scans = re.findall(
        r"Location: [^\n]*feed_actions.parquet]\n(.*?)ReadSchema: struct<(.*?)>",
        plan,
        re.DOTALL,
    )
    return [(filters, set(re.findall(r"(\w+):", schema))) for filters, schema in scans]


@pytest.mark.parametrize(
    "job, needed",
    [
        ("feed_kpis", {"user_id", "action"}),
        ("funnel_by_os", {"os", "action"}),
        ("welch_ttest", {"user_id", "action", "exp_group"}),
        ("sql_template_query", {"user_id", "action", "exp_group"}),
        ("campaign_top_posts", {"post_id", "action"}),
        ("chained_forecast", {"user_id", "action", "country"}),
    ],
)
def test_feed_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    plan_of, job, needed
):
    ((filters, read_columns),) = parse_feed_scans(plan_of(job))
    assert "GreaterThanOrEqual(time" in filters and "LessThan(time" in filters
    assert read_columns == needed | {"time"}


def test_date_partitioned_feed_uses_partition_pruning(
    spark, awkward_dir, tmp_path, plan_of
):
    january_df = FEED.read(spark, awkward_dir).filter("event_date >= '2025-01-01'")
    january_df.write.partitionBy("event_date").parquet(FEED.location(tmp_path))
    ((filters, _),) = parse_feed_scans(
        plan_of("feed_kpis", str(tmp_path), run_date=date(2025, 1, 9))
    )
    assert re.search(r"PartitionFilters: .*>= 2025-01-02.*<= 2025-01-08", filters)


def test_date_range_filter_skips_long_gaps_between_periods(spark):
    starts = [date(2024, 1, 1), date(2024, 2, 20), date(2024, 9, 1), date(2024, 7, 9)]
    ends = [date(2024, 3, 31), date(2024, 2, 21), date(2024, 9, 2), date(2024, 5, 1)]
    periods = joins.DateRanges(make_df(spark, start_date=starts, end_date=ends))
    calendar_df = make_df(
        spark, event_date=date_range(date(2023, 12, 1), date(2024, 12, 1))
    )
    filtered_df = calendar_df.withColumn("time", day_start("event_date")).filter(
        periods.covers()
    )
    assert distinct_values(filtered_df, "event_date") == date_range(
        starts[0], ends[0]
    ) + date_range(starts[2], ends[2])


def test_dimension_slices_prunes_user_id_from_feed_scan(plan_of):
    ((_, read_columns),) = parse_feed_scans(plan_of("dimension_slices"))
    assert "user_id" not in read_columns


@pytest.mark.parametrize(
    "job",
    [
        "active_users",
        "rolling_active_users",
        "campaign_participant_activity",
        "experiment_daily_monitor",
        "mann_whitney",
        "alert_threshold_sweep",
        "forecast_backtest",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|SinglePartition", plan_of(job)
    )


def test_model_fitting_uses_all_cores_even_for_small_series(spark, sample_dir):
    assert (
        discover_jobs()["country_models"](spark, sample_dir).rdd.getNumPartitions()
        >= spark.sparkContext.defaultParallelism
    )


def test_period_table_is_broadcast_only_within_row_limit(plan_of, monkeypatch):
    assert "BroadcastHashJoin" in plan_of("experiment_group_summary")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    assert "Broadcast" not in plan_of("experiment_group_summary")


@pytest.mark.parametrize(
    "job, cut",
    [("top_senders", "TakeOrdered"), ("campaign_top_posts", "WindowGroupLimit")],
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, job, cut):
    assert cut in plan_of(job)


def test_bootstrap_window_inputs_exclude_cells_column(plan_of):
    window_inputs = re.findall(
        r"\) Window\nInput \[\d+\]: (.*)", plan_of("poisson_bootstrap")
    )
    assert window_inputs and not any("cells" in columns for columns in window_inputs)
