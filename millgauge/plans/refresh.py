"""End-to-end batch pipeline, from a directory of CSV files to the dashboard metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from millgauge.plans.build import build_marts, record_tests
from millgauge.plans.export import read_export
from millgauge.plans.marts import MART_COLUMNS
from millgauge.plans.raw import store_delivery
from millgauge.plans.staging import build_staging
from millgauge.quality.data_tests import gate, run_tests
from millgauge.reports.dashboard import compute_filtered_panels
from millgauge.reports.selections import Selection
from millgauge.sources.csv_tables import write_tables
from millgauge.sources.landing import Delivery
from millgauge.sources.plant import Plant
from millgauge.sources.schemas import SOURCE_COLUMNS
from millgauge.sources.warehouse import MARTS, RAW, Warehouse

STAGES = ("load", "build", "test", "export")


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    export_dir: str,
    stages: Collection[str] = STAGES,
    strict: bool = False,
    part_folders: bool = False,
) -> None:
    """Load CSVs from ``landing_dir``, build and test the marts, and write them to ``export_dir``.

    Stages are idempotent: each reads only stored upstream output and fully overwrites its own.
    After a failure, rerun all ``stages`` or resume from the interrupted one; neither loses or
    duplicates rows. A stage rejects incomplete input left by an interrupted stage.

    Failed tests are always recorded. With ``strict`` they also raise ``DataTestError``, which
    leaves the previous export in place. With ``part_folders``, a delivered ``TABLE.csv`` may also
    be a directory of part files, plain or gzipped. A delivery with none of the seven tables is
    rejected, since loading it would only empty the warehouse.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}.")
    spark = warehouse.spark
    if "load" in stages:
        delivery = Delivery(spark, landing_dir, part_folders=part_folders)
        delivery.require_files(*SOURCE_COLUMNS)
        store_delivery(warehouse, delivery)
    if "build" in stages:
        warehouse.require_complete(RAW, SOURCE_COLUMNS)
        build_marts(
            warehouse, build_staging(warehouse, Plant(spark, warehouse.folder(RAW)))
        )
    if "test" in stages:
        test_results = record_tests(
            warehouse, run_tests(warehouse.read_complete(MARTS, MART_COLUMNS))
        )
        if strict:
            gate(test_results)
    if "export" in stages:
        write_tables(spark, warehouse.read_complete(MARTS, MART_COLUMNS), export_dir)


def compute_dashboard_metrics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute dashboard metrics from ``export_dir`` as ``panel``, ``item`` and ``figure``."""
    facts = read_export(spark, export_dir, ("fct_production", "fct_downtime"))
    return compute_filtered_panels(facts, {"all": Selection()}).drop("selection")
