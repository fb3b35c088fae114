"""Test the short queries against hand-computed results on a small log and cross-check their totals."""

from datetime import date

import pytest

from feedgauge.plans import campaigns, extracts, planning, profiling, trends
from tests.support import action, add_files, message

FEED = [
    action(1, "2024-11-14 10:00", os="Android"),
    action(1, "2024-11-14 11:00", "like", os="Android"),
    action(2, "2024-11-14 12:00", os="android", post_id=2),
    action(2, "2024-11-15 12:00", os=None, post_id=2),
    action(3, "2024-11-15 13:00", post_id=2, exp_group=2),
    *[action(3, "2024-11-15 14:00", "like", post_id=2, exp_group=2)] * 2,
    action(4, "2024-11-16 09:00", "share", post_id=None, country=None),
]
MESSAGES = [message(1, "2024-11-14 15:00", 2), message(5, "2024-11-10 15:00", None)]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = add_files(
        tmp_path_factory.mktemp("by_hand"), feed=FEED, messages=MESSAGES
    )

    def date_to_day(value):
        return value.day if isinstance(value, date) else value

    return lambda job, **options: [
        tuple(map(date_to_day, row))
        for row in job(spark, data_dir, **options).collect()
    ]


@pytest.mark.parametrize(
    "job, options, expected",
    [
        (
            profiling.platform_views,
            {},
            {(14, "Aland", 1, 0, 1), (15, "Aland", 0, 1, 1)},
        ),
        (
            profiling.recency_distribution,
            {"run_date": date(2024, 11, 14)},
            {(0, 2), (4, 1)},
        ),
        (profiling.active_days_distribution, {}, {(1, 4), (2, 1)}),
        (profiling.group_sizes, {}, {(1, 3), (2, 1)}),
        (profiling.country_ctr, {}, {("Aland", 0.75, 1.0), (None, None, None)}),
        (profiling.age_ctr, {}, {(0, 30, 4, 3, 75.0)}),
        (profiling.post_ctr_distribution, {}, {(1.0, 1), (0.66, 1)}),
        (profiling.messaging_intensity, {}, {(14, "Aland", 3, 1, 1 / 3)}),
        (
            profiling.country_coverage,
            {},
            {
                (10, "Aland", None, 1),
                (14, "Aland", 3, 1),
                (15, "Aland", 4, None),
                (16, None, 1, None),
            },
        ),
        (campaigns.most_liked_posts, {}, {(1, 1, 1, 1), (2, 1, 0, 2)}),
        (
            campaigns.most_liked_posts,
            {"last_day": date(2024, 11, 15), "limit": 1},
            {(2, 3, 2, 1)},
        ),
    ],
)
def test_query_returns_expected_rows(rows_of, job, options, expected):
    rows = rows_of(job, **options)
    assert set(rows) == expected and len(rows) == len(expected)


@pytest.mark.parametrize(
    "job, options, count",
    [
        (extracts.combined_log, {}, 10),
        (extracts.message_edges, {}, 1),
        (extracts.yesterday_feed, {"run_date": date(2024, 11, 16)}, 4),
        (
            extracts.messages_between,
            {"first_day": date(2024, 11, 10), "last_day": date(2024, 11, 13)},
            1,
        ),
        (extracts.feed_of_groups, {"groups": [2]}, 3),
        (extracts.single_service_users, {}, 4),
        (extracts.user_buckets, {}, 4),
        (trends.monthly_totals, {}, 1),
        (trends.daily_overview, {}, 1),
    ],
)
def test_extract_returns_expected_row_count(rows_of, job, options, count):
    assert len(rows_of(job, **options)) == count


def test_viewer_leaderboard_is_sorted(rows_of):
    assert rows_of(profiling.viewer_leaderboard) == [
        (2, 2, 0),
        (3, 1, 2),
        (1, 1, 1),
        (4, 0, 0),
    ]


def test_platform_and_action_totals_match_feed_counts(spark, sample_dir):
    feed_df = extracts.feed_log(spark, sample_dir)
    jobs = profiling.platform_views, profiling.action_mix
    platform_totals, action_totals = (
        job(spark, sample_dir).groupBy().sum().first() for job in jobs
    )
    assert (sum(platform_totals), sum(action_totals)) == (
        feed_df.filter("action = 'view'").count(),
        feed_df.count(),
    )


def test_triggered_power_accepts_custom_durations_and_replicates(spark, sample_dir):
    (row,) = planning.triggered_power(
        spark, sample_dir, threshold=2, durations=[3], replicates=8, seed=1
    ).collect()
    assert row.weeks == 3 and row.triggered and row.power * 8 == round(row.power * 8)
