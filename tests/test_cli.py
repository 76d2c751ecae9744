"""Test the command-line interface."""

import json
from datetime import date
from pathlib import Path

import pytest

from fareloom.cli import build_parser, main
from fareloom.jobs import JOBS
from tests.support import run_reference_sql


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in [*JOBS, "extract_database"]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out
        assert name in parser.format_help()


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["rider_segments", "raw", "--as-of", "2025-02-03"]).as_of == date(
        2025, 2, 3
    )
    assert parse(["approx_fare_quantiles", "raw", "--percents", "1", "2"]).percents == [
        1,
        2,
    ]
    assert (
        parse(["collusion_pairs", "raw", "--min-rider-share", "0.3"]).min_rider_share
        * 10
        == 3
    )


def test_saves_result_in_requested_format(spark, hostile, output):
    assert (
        main(["stg_cities", hostile, "--save", output, "--format", "json"], spark) == 0
    )
    lines = "".join(
        path.read_text() for path in Path(output).glob("*.json")
    ).splitlines()
    expected = run_reference_sql("stg_cities", hostile)["city_id"].to_pylist()
    assert sorted(json.loads(line)["city_id"] for line in lines) == sorted(expected)


def test_strict_mode_returns_nonzero_exit_code_on_failed_checks(spark, realistic):
    base_args = ["source_freshness", realistic, "--strict", "--as-of"]
    assert main([*base_args, "2024-06-01T00:00"], spark) == 0
    assert main([*base_args, "2030-01-01T00:00"], spark) == 3
