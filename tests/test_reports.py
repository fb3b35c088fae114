from datetime import date

import pytest
from pyspark.sql import functions as F

from feedgauge.catalog import discover_jobs
from feedgauge.plans import campaigns, dashboard, reports
from feedgauge.sources.outbox import Outbox
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    at,
    collect_by_key,
    message,
    collect_dicts,
    make_records,
)


def test_each_report_is_posted_once_per_run_date(spark, awkward_dir, tmp_path):
    for run_date in (date(2025, 1, 10), date(2025, 1, 11), date(2025, 1, 11)):
        report_df = reports.feed_report(spark, awkward_dir, run_date, str(tmp_path))
        reports.app_report(spark, awkward_dir, run_date, str(tmp_path))
    posted_messages = collect_by_key(
        Outbox(spark, str(tmp_path)).messages(), "subject", "ts"
    )
    assert set(posted_messages) == {
        (name, at(day))
        for name in ("feed", "app")
        for day in ("2025-01-10", "2025-01-11")
    }
    assert (
        posted_messages["feed", at("2025-01-11")]["message"]
        == report_df.agg(F.max("message")).first()[0]
    )
    for chart in ("feed_kpis", "funnel_by_os", "funnel_by_source", "mau_by_service"):
        attachment_df = spark.read.parquet(
            str(tmp_path / "attachments" / chart / "run=2025-01-11")
        )
        assert_same_rows(attachment_df, discover_jobs()[chart](spark, awkward_dir))


def test_digest_summarizes_latest_available_date(spark, tmp_path):
    feed = [
        action(1, "2025-01-08", action_type)
        for action_type in ("view", "view", "view", "like")
    ]
    data_dir = add_files(
        tmp_path, feed=[*feed, action(2, "2025-01-05", "like"), action(2, "2025-01-11")]
    )
    assert reports.feed_digest(spark, data_dir).first().message.splitlines() == [
        "Feed on 2025-01-08",
        "DAU: 1",
        "Views: 3",
        "Likes: 1",
        "CTR: 33.33%",
    ]
    assert (
        reports.feed_digest(spark, data_dir, date(2025, 1, 6))
        .first()
        .message.endswith("CTR: n/a")
    )


def test_mau_groups_by_year_and_month(spark, tmp_path):
    feed = [action(1, "2024-01-05"), action(2, "2025-01-05")]
    data_dir = add_files(
        tmp_path,
        feed=feed,
        messages=[message(3, "2025-01-09", 1), message(3, "2025-02-01", 1)],
    )
    assert sorted(reports.mau_by_service(spark, data_dir).collect()) == [
        (date(2024, 1, 1), 1, 0),
        (date(2025, 1, 1), 1, 1),
    ]


@pytest.fixture(scope="module")
def refreshed_twice(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dashboard")
    for run_date in (date(2024, 11, 1), date(2026, 1, 1)):
        dashboard.dashboard_refresh(spark, awkward_dir, run_date, str(output_dir))
    return output_dir


@pytest.mark.parametrize(
    "table",
    [
        "active_users",
        "daily_users_by_service",
        "same_day_sender_share",
        "message_volume",
        "top_senders",
        "retention_cohorts",
        "weekly_lifecycle",
    ],
)
def test_dashboard_table_matches_standalone_job(
    spark, awkward_dir, refreshed_twice, table
):
    assert_same_rows(
        spark.read.parquet(str(refreshed_twice / table)),
        discover_jobs()[table](spark, awkward_dir),
    )


def test_lifecycle_states_account_for_every_user(spark, awkward_dir):
    weeks = collect_dicts(
        dashboard.weekly_lifecycle(spark, awkward_dir).orderBy("week_start")
    )
    for previous_week, week in zip(weeks, weeks[1:]):
        assert (week["week_start"] - previous_week["week_start"]).days == 7
        assert (
            week["retained_users"] + week["gone_users"] == previous_week["active_users"]
        )
        assert (
            week["new_users"] + week["retained_users"] + week["returned_users"]
            == week["active_users"]
        )


def test_before_phase_of_open_ended_campaign_covers_all_history(spark, tmp_path):
    open_ended_campaigns = make_records(
        "campaigns", (1, None, "#tag", date(2024, 11, 1), date.max)
    )
    feed = [
        action(1, "1969-12-31 23:59:59"),
        action(2, "2024-10-31"),
        action(2, "2024-11-01"),
    ]
    report_df = campaigns.campaign_report(
        spark, add_files(tmp_path, feed=feed, campaigns=open_ended_campaigns)
    )
    assert {row.phase: row.reach for row in report_df.collect()} == {
        "before": 2,
        "during": 1,
        "after": 0,
    }


def test_campaign_report_writes_daily_series_and_top_posts(
    spark, awkward_dir, tmp_path
):
    report_df = campaigns.campaign_report(spark, awkward_dir, str(tmp_path))
    series_df, top_posts_df = (
        spark.read.parquet(str(tmp_path / table))
        for table in ("daily_series", "top_posts")
    )
    assert series_df.count() == report_df.agg(F.sum("active_days")).first()[0]
    assert_same_rows(top_posts_df, campaigns.campaign_top_posts(spark, awkward_dir))
