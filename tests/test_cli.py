"""Tests for the command-line interface."""

import pytest

from millgauge.cli import main
from millgauge.jobs import all_jobs
from tests.comparison import assert_rows
from tests.plants import NOON, run, stop, write_rows


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_accepts_options_and_filters(spark, plant_dir, tmp_path):
    data_dir = plant_dir(
        production_runs=[run(), run(shift_id="SB"), run(machine_id="M2")]
    )
    command = f"run oee_by_machine --data {data_dir} --output {tmp_path}/result --set target=0.95"
    filters = "--only shift_id=SA --only shift_id=SC --only first_date=2024-03-01"
    filters += " --only is_weekend=false --only year=2024"
    assert main(f"{command} {filters}".split()) == 0
    result_df = spark.read.parquet(f"{tmp_path}/result").select(
        "machine_id", "n_runs", "meets_target"
    )
    assert_rows(result_df, [("M1", 1, False), ("M2", 1, False)])
    with pytest.raises(SystemExit, match="no option colour"):
        main(f"{command} --set colour=red".split())


def test_parses_timestamp_and_list_options(spark, plant_dir, tmp_path):
    data_dir = plant_dir(downtime_events=[stop(), stop(production_date=None)])
    options = "--set first_load_at=2024-03-04T12:00 --set months=2024-01,2024-03"
    command = (
        f"run month_backfill --data {data_dir} --output {tmp_path}/result {options}"
    )
    assert main(command.split()) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), [("2024-03", 1, 10, NOON)])


def test_watch_processes_available_feed_files(spark, plant_dir, tmp_path, capsys):
    feed_file = tmp_path / "feed" / "downtime_events.parquet" / "first.parquet"
    write_rows(feed_file, "downtime_events", [stop(reason_id="D100")])
    path_args = (
        f"--data {plant_dir()} --warehouse {tmp_path}/kept --feed {tmp_path}/feed"
    )
    assert main(f"watch services_due {path_args}".split()) == 0
    assert "2024-03-04" in capsys.readouterr().out
