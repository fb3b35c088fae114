import math
import struct
from datetime import date, datetime, timedelta, timezone

import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, lit, var_pop

from feedgauge.functions import dates
from feedgauge.functions.columns import floor_steps, round_half_even
from feedgauge.functions.hashing import hash_bucket, uniform
from tests.support import at, make_df, collect_dicts

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


@few_examples
@given(
    ids=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1),
    buckets=st.integers(1, 1000),
)
@example(ids=[-(2**63), -1, 0, 1, 2**32, 2**63 - 1], buckets=50)
def test_hash_bucket_matches_standard_unsigned_xxh64(spark, ids, buckets):
    rows = make_df(spark, id=ids).select("id", hash_bucket("id", buckets)).collect()
    assert dict(rows) == {
        i: xxhash.xxh64_intdigest(struct.pack("<q", i)) % buckets for i in ids
    }


def test_int_id_is_hashed_as_four_bytes(spark):
    assert evaluate_expressions(
        spark, *[hash_bucket(lit(i), 50) for i in range(1, 6)]
    ) == [47, 12, 7, 19, 31]


def test_uniform_is_uniformly_distributed_and_uncorrelated_across_salts_and_seeds(
    spark,
):
    x = uniform(1, "a", "id")
    y = uniform(1, "b", "id")
    z = uniform(2, "a", "id")
    stats = (
        spark.range(100_000)
        .agg(F.min(x), F.max(x), avg(x), var_pop(x), corr(x, y), corr(x, z))
        .first()
    )
    assert 0 <= stats[0] and stats[1] < 1
    assert list(stats[2:]) == pytest.approx([1 / 2, 1 / 12, 0, 0], abs=0.012)


@few_examples
@given(
    moments=st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(9000, 1, 1)), min_size=1
    )
)
@example(
    moments=[
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 11, 3, 9, 15),
        datetime(2024, 12, 30),
    ]
)
def test_date_functions_use_utc(spark, moments):
    day = dates.utc_date("time")
    df = make_df(
        spark, time=[ts.replace(tzinfo=timezone.utc) for ts in moments]
    ).withColumns(
        {
            "quarter": dates.quarter_hour_start("time"),
            "clock": dates.format_utc_time("time"),
            **{grain: dates.period_start(day, grain) for grain in dates.GRAINS},
        }
    )
    for row in collect_dicts(df):
        time = row["time"]
        assert row["quarter"] == time.replace(
            minute=time.minute // 15 * 15, second=0, microsecond=0
        )
        assert row["clock"] == f"{time:%H:%M}"
        assert row["day"] == time.date()
        assert row["week"] == time.date() - timedelta(days=time.weekday())
        assert row["month"] == time.date().replace(day=1)


def test_date_ranges_are_inclusive_and_time_ranges_are_end_exclusive(spark):
    times = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2025-01-02 23:59:59.999999",
        "2025-01-03",
    ]
    df = make_df(spark, n=range(4), time=map(at, times)).withColumn(
        "event_date", dates.utc_date("time")
    )

    def get_matching_ids(condition):
        return sorted(row.n for row in df.filter(condition).collect())

    assert get_matching_ids(dates.between_days(date(2025, 1, 1), date(2025, 1, 2))) == [
        1,
        2,
    ]
    assert get_matching_ids(dates.on_days([date(2024, 12, 31), date(2025, 1, 3)])) == [
        0,
        3,
    ]
    assert get_matching_ids(dates.on_days([])) == []
    assert get_matching_ids(
        dates.between_times(
            datetime(2025, 1, 1), datetime.fromisoformat("2025-01-03T03:00+03:00")
        )
    ) == [1, 2]


def test_rounding_uses_binary_doubles_not_decimal_representation(spark):
    rounded = [
        round_half_even(lit(value), 2)
        for value in (1.015, 0.125, 0.375, 149_577 / 686_573 * 100)
    ]
    assert evaluate_expressions(spark, *rounded, floor_steps(lit(0.29), 2)) == [
        1.01,
        0.12,
        0.38,
        21.79,
        28,
    ]
