"""Tests for the command-line interface."""

import json

import pytest

from shelfledger.cli import main
from shelfledger.jobs import JOBS
from shelfledger.rules import Rules
from tests.support.records import make_listing, update, values, write_sources


def test_every_job_has_help(capsys):
    for job_name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            main([job_name, "--help"])
        assert exc_info.value.code == 0
        assert "--source" in capsys.readouterr().out


def test_rules_and_as_of_options_are_applied(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", inventory_levels=[update("2020-10-01T12:00:00-04:00", 4)]
    )
    rules_path = tmp_path / "rules.json"
    output_dir = str(tmp_path / "result")
    rules_path.write_text(
        json.dumps({"report_start": "2020-10-02", "market_areas": {"MIA": "South"}})
    )
    options = [
        "--rules",
        str(rules_path),
        "--as-of",
        "2020-10-04T03:00",
        "--output",
        output_dir,
    ]
    main(["daily_inventory", "--source", source_dir, *options])
    assert values(spark.read.parquet(output_dir), "date", "msa") == [
        ("2020-10-02", "South"),
        ("2020-10-03", "South"),
    ]


def test_backfill_uses_date_range_and_requires_target(spark, tmp_path):
    loads = [make_listing(f"2020-10-0{day}T09:00:00") for day in (1, 2, 3)]
    command = [
        "backfill_product_inventory",
        "--source",
        write_sources(tmp_path / "sources", product_loads=loads),
    ]
    command += [
        "--first-date",
        "2020-10-02",
        "--last-date",
        "2020-10-02",
        "--as-of",
        "2020-10-04T03:00",
    ]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--target", str(tmp_path)])
    assert values(spark.read.parquet(str(tmp_path / "product_inventory")), "date") == [
        ("2020-10-02",)
    ]


def test_as_of_option_is_required(tmp_path):
    with pytest.raises(SystemExit, match="missing --as-of"):
        main(
            ["refresh_all_tables", "--source", str(tmp_path), "--target", str(tmp_path)]
        )


def test_rejects_unknown_rules_and_timezone_aware_timestamps():
    with pytest.raises(TypeError):
        Rules.from_settings({"report_begin": "2020-10-02"})
    with pytest.raises(ValueError):
        Rules.from_settings({"as_of": "2020-12-21T03:00:00+01:00"})
