from datetime import timedelta

import pandas as pd
import pytest

from feedgauge.operators import anomalies
from feedgauge.operators.anomalies import BandConfig
from feedgauge.plans import monitoring
from feedgauge.sources.outbox import Outbox
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    at,
    make_df,
    collect_by_key,
    collect_dicts,
)

START = at("2025-01-11 10:00")
QUARTER_HOUR = timedelta(minutes=15)


def series(spark, values):
    times = [START + QUARTER_HOUR * step for step in range(len(values))]
    return make_df(
        spark,
        metric=["m"] * len(values),
        ts=times,
        value=[float(value) for value in values],
    )


def test_spike_in_latest_complete_bucket_posts_one_alert_with_chart(spark, tmp_path):
    views = [10, 12, 11, 13, 12, 11, 12, 40, 1]
    feed = [
        action(1, START + QUARTER_HOUR * step)
        for step, count in enumerate(views)
        for _ in range(count)
    ]
    data_dir = add_files(tmp_path, feed=feed)
    outbox = str(tmp_path / "outbox")
    for now in ("2025-01-11 12:01", "2025-01-11 12:14"):
        results = collect_by_key(
            monitoring.anomaly_alert_run(spark, data_dir, at(now), outbox=outbox),
            "metric",
        )
    assert [metric for metric, row in results.items() if row["is_alert"]] == ["views"]
    (alert,) = collect_dicts(Outbox(spark, outbox).messages())
    assert (alert["subject"], alert["ts"]) == ("views", at("2025-01-11 11:45"))
    assert (
        "views" in alert["message"]
        and "40.00" in alert["message"]
        and "233.33%" in alert["message"]
    )
    chart_rows = collect_dicts(
        spark.read.parquet(f"{outbox}/attachments/alert_series").orderBy("ts")
    )
    assert [row["value"] for row in chart_rows] == views[:-1]
    assert [(row["low"], row["up"]) for row in chart_rows[2:4]] == [
        (None, None),
        (8, 15),
    ]
    wide_band_df = monitoring.anomaly_alert_run(
        spark, data_dir, at("2025-01-11 12:01"), width=30
    )
    assert wide_band_df.where("is_alert").isEmpty()


def test_total_outage_alerts_only_when_gaps_are_filled(spark, tmp_path):
    data_dir = add_files(
        tmp_path, feed=[action(1, START + QUARTER_HOUR * step) for step in range(8)]
    )

    def get_alerts(**options):
        results_df = monitoring.anomaly_alert_run(
            spark, data_dir, at("2025-01-11 12:16"), **options
        )
        return {row.metric: row.value for row in results_df.where("is_alert").collect()}

    assert get_alerts() == {}
    assert get_alerts(fill_gaps=True) == {"users_feed": 0, "views": 0}


@pytest.mark.parametrize("history", [1, 4, 5, 8])
def test_chart_bands_match_pandas_rolling_windows(spark, history):
    values = pd.Series([(step * step * 37) % 101 / 7 for step in range(60)])
    q25, q75 = (values.shift().rolling(history).quantile(q) for q in (0.25, 0.75))
    bands = (
        anomalies.chart_bands(
            series(spark, values), ["metric"], BandConfig(2.5, history)
        )
        .orderBy("ts")
        .toPandas()
    )
    for name, raw_bound in (
        ("low", q25 - 2.5 * (q75 - q25)),
        ("up", q75 + 2.5 * (q75 - q25)),
    ):
        expected = raw_bound.rolling(history, center=True, min_periods=1).mean()
        assert list(bands[name]) == pytest.approx(list(expected), nan_ok=True)


@pytest.mark.parametrize("level", [0.1, 1 / 3, 10**12 + 1])
def test_constant_series_does_not_alert_on_rounding_error(spark, level):
    assert anomalies.find_alerts(series(spark, [level] * 20), ["metric"]).isEmpty()


def test_later_buckets_do_not_change_earlier_alerts(spark, sample_dir):
    now = at("2024-12-01")
    earlier_alerts = [
        row
        for row in collect_dicts(monitoring.anomaly_replay(spark, sample_dir))
        if row["ts"] < now
    ]
    assert_same_rows(monitoring.anomaly_replay(spark, sample_dir, now), earlier_alerts)


def test_catch_up_posts_each_missed_alert_once(spark, awkward_dir, tmp_path):
    monitoring.alert_catch_up(spark, awkward_dir, at("2024-11-01"), str(tmp_path))
    alerts = collect_by_key(
        monitoring.alert_catch_up(spark, awkward_dir, outbox=str(tmp_path)),
        "subject",
        "ts",
    )
    assert (
        alerts.keys()
        == collect_by_key(
            monitoring.anomaly_replay(spark, awkward_dir), "metric", "ts"
        ).keys()
    )
    assert not any("null" in row["message"] for row in alerts.values())


def test_catch_up_resumes_without_previously_processed_rows(spark, tmp_path):
    def run_catch_up(dir_name, views, now):
        feed = [
            action(1, START + QUARTER_HOUR * step)
            for step, count in enumerate(views)
            for _ in range(count)
        ]
        return monitoring.alert_catch_up(
            spark,
            add_files(tmp_path / dir_name, feed=feed),
            at(now),
            str(tmp_path / "box"),
        )

    assert run_catch_up("first", [5] * 7, "2025-01-11 11:50").isEmpty()
    (alert,) = run_catch_up("second", [0] * 7 + [40], "2025-01-11 12:00").collect()
    assert "40.00" in alert.message


def test_band_config_rejects_zero_history():
    with pytest.raises(ValueError):
        BandConfig(history=0)
