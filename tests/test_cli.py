from datetime import datetime

import pytest

from clinmart import cli
from tests.helpers import collect_column


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(
        name in parser.format_help()
        for name in ("clean_assessments", "refresh_reports", "watch_requests")
    )
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert (
            exc_info.value.code == 0 and f"clinmart {name}" in capsys.readouterr().out
        )


def test_parses_typed_options():
    args = cli.build_parser().parse_args(
        ["load_in_place", "somewhere", "--loaded-at", "2025-03-01T02:00"]
    )
    assert (args.location, args.loaded_at) == ("somewhere", datetime(2025, 3, 1, 2))


def test_prints_report_to_stdout(spark, small, capsys):
    cli.main(["cohort_count", small, "--older-than", "200"])
    assert [
        line.strip("| ") for line in capsys.readouterr().out.splitlines() if "|" in line
    ] == ["cohort_size", "0"]


def test_save_result_writes_parquet(spark, small, output):
    cli.main(
        [
            "age_bins",
            small,
            "--edges",
            "0",
            "50",
            "200",
            "--labels",
            "young",
            "old",
            "--save-result",
            output,
        ]
    )
    assert set(collect_column(spark.read.parquet(output).dropna(), "age_group")) == {
        "young",
        "old",
    }


def test_passes_preprocessing_options_to_job(spark, small, output):
    cli.main(
        [
            "prepare_requests",
            small,
            "--encoding",
            "one_hot",
            "--scaling",
            "none",
            "--save-result",
            output,
        ]
    )
    assert "indicators" in spark.read.parquet(output).columns
