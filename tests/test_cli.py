from datetime import date, datetime

import pytest

from feedgauge import cli
from feedgauge.catalog import discover_jobs
from feedgauge.plans.planning import Scenario


def parse_args(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_options_are_parsed_to_job_parameter_types():
    assert parse_args("feed_kpis d --run-date 2025-02-01 --days 3").run_date == date(
        2025, 2, 1
    )
    assert parse_args("metrics_15m d --now 2025-02-01T10:05").now == datetime(
        2025, 2, 1, 10, 5
    )
    assert parse_args("power_curve d --sizes 10 20").sizes == [10, 20]
    assert parse_args("power_by_duration d --triggered").triggered is True
    assert parse_args('sql_template_query d --parameters {"n":1}').parameters == {
        "n": 1
    }
    study_args = parse_args(
        'sample_size_study d --output o --scenarios {"scenario":"x","weeks":3,"threshold":null}'
    )
    assert study_args.scenarios == [Scenario("x", 3, None)]


@pytest.mark.parametrize(
    "line", ["daily_etl d --target t", "daily_etl d --run-date 2025-02-01"]
)
def test_scheduled_job_requires_run_date_and_target(line):
    with pytest.raises(SystemExit):
        parse_args(line)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out and name in parser.format_help()


def test_result_is_printed_or_saved(spark, sample_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["top_senders", sample_dir, "--limit", "3"])
    assert "active_days" in capsys.readouterr().out
    cli.main(
        ["top_senders", sample_dir, "--limit", "3", "--save-to", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
