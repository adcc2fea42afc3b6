"""Tests for building, validating, exporting and refreshing the warehouse."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from millgauge.plans.dashboard_model import resolve_relationships
from millgauge.plans.marts import MART_COLUMNS, dim_shifts
from millgauge.plans.staging import build_staging, stg_production_runs
from millgauge.quality.quarantine import fct_production_quarantine
from millgauge.sources.plant import MissingSourceError, Plant
from millgauge.sources.schemas import RUN_COLUMNS
from millgauge.sources.warehouse import MARTS, Warehouse
from tests.comparison import assert_rows, collect_sorted_rows
from tests.plants import run, stop


def read_exported_csv(folder: Path) -> list[dict]:
    """Read an exported table with Python's CSV reader, independently of Spark."""
    records = []
    for part_path in folder.glob("part-*"):
        with part_path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_unmapped_layer_uses_default_database(spark, plant_dir, tmp_path):
    dim_shifts(spark, plant_dir(), Warehouse(spark, str(tmp_path), databases={}))
    assert spark.table("default.dim_shifts").count() == 2


def test_existing_managed_table_is_not_overwritten(spark, plant_dir, tmp_path):
    spark.sql("CREATE DATABASE someone_elses")
    spark.range(3).write.saveAsTable("someone_elses.dim_shifts")
    with pytest.raises(FileExistsError):
        dim_shifts(
            spark,
            plant_dir(),
            Warehouse(spark, str(tmp_path), {MARTS: "someone_elses"}),
        )
    assert spark.table("someone_elses.dim_shifts").count() == 3


def test_error_message_names_missing_table_or_column(
    spark, plant_dir, warehouse, tmp_path
):
    with pytest.raises(MissingSourceError, match="machines"):
        build_staging(warehouse, Plant(spark, str(tmp_path)))
    tables = Plant(spark, plant_dir()).tables()
    tables["shifts"] = tables["shifts"].drop("end_hour")
    with pytest.raises(MissingSourceError, match="shifts lacks end_hour"):
        build_staging(warehouse, Plant(spark, tables))


def test_staging_casts_and_reorders_columns_and_drops_extras(spark, plant_dir):
    runs = Plant(spark, plant_dir(production_runs=[run()])).runs
    string_columns = [runs[name].cast("string") for name in reversed(runs.columns)]
    raw_runs = runs.select(F.lit(1).alias("helper"), *string_columns)
    staged = stg_production_runs(spark, {"production_runs": raw_runs})
    assert staged.dtypes == list(RUN_COLUMNS.items())
    assert collect_sorted_rows(staged) == collect_sorted_rows(runs)


def test_corrected_run_moves_from_quarantine_to_published_table(
    spark, plant_dir, warehouse
):
    def read_output(destination: str):
        return warehouse.table(MARTS, f"fct_production_checked_{destination}")

    invalid_run = run(machine_id="GONE", total_count=0)
    fct_production_quarantine(
        spark, plant_dir(production_runs=[invalid_run]), warehouse
    )
    assert_rows(
        read_output("quarantined").select("failed_tests"),
        [("unknown_machine,null_oee",)],
    )
    assert read_output("published").isEmpty()

    fct_production_quarantine(spark, plant_dir(production_runs=[run()]), warehouse)
    assert read_output("published").dtypes == list(
        MART_COLUMNS["fct_production"].items()
    )
    assert (read_output("published").count(), read_output("quarantined").count()) == (
        1,
        0,
    )


def test_cyclic_relationships_are_rejected():
    with pytest.raises(ValueError, match="loop"):
        resolve_relationships(MART_COLUMNS)
    with pytest.raises(ValueError, match="loop"):
        resolve_relationships({"a": ["x", "y"], "b": ["y", "z"], "c": ["z", "x"]})
