"""Staging layer: one typed view per source table. Marts may read only from these views.

Each view enforces the names, order and types of the declared columns and drops any others. Views
do not filter or clean data, and are only evaluated when queried.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millgauge.jobs import job
from millgauge.session import run_concurrently
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import SOURCE_COLUMNS, build_cast_exprs
from millgauge.sources.warehouse import RAW, STAGING, Warehouse


def build_staging(
    warehouse: Warehouse, plant: Plant, tables: Iterable[str] = SOURCE_COLUMNS
) -> dict[str, DataFrame]:
    """Create a ``stg_TABLE`` view for each of ``tables`` and return the views keyed by table name.

    File-based tables are registered in place in the raw layer; DataFrame sources are written to the
    staging layer. A missing table or declared column raises ``MissingSourceError`` before anything
    is changed.
    """
    schemas = {table: SOURCE_COLUMNS[table] for table in tables}
    checks = [
        partial(plant.checked, table, columns) for table, columns in schemas.items()
    ]
    sources = dict(zip(schemas, run_concurrently(plant.spark, checks), strict=True))
    views = {}
    for table, columns in schemas.items():
        if location := plant.location(table):
            base_table = (RAW, table)
            warehouse.attach(*base_table, location, sources[table].schema)
        else:
            base_table = (STAGING, f"given_{table}")
            warehouse.store(*base_table, sources[table])
        query = f"SELECT {', '.join(build_cast_exprs(columns))} FROM {warehouse.name(*base_table)}"
        views[table] = warehouse.define_view(STAGING, f"stg_{table}", columns, query)
    return views


def _build_staging_view(
    plant: Plant, warehouse: Warehouse | None, table: str
) -> DataFrame:
    return build_staging(warehouse or Warehouse.scratch(plant.spark), plant, [table])[
        table
    ]


@job
def stg_machines(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for machines."""
    return _build_staging_view(Plant(spark, source), warehouse, "machines")


@job
def stg_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for products."""
    return _build_staging_view(Plant(spark, source), warehouse, "products")


@job
def stg_operators(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for operators."""
    return _build_staging_view(Plant(spark, source), warehouse, "operators")


@job
def stg_shifts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for shifts."""
    return _build_staging_view(Plant(spark, source), warehouse, "shifts")


@job
def stg_downtime_reasons(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for downtime reasons."""
    return _build_staging_view(Plant(spark, source), warehouse, "downtime_reasons")


@job
def stg_production_runs(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for production runs."""
    return _build_staging_view(Plant(spark, source), warehouse, "production_runs")


@job
def stg_downtime_events(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the typed staging view for downtime events."""
    return _build_staging_view(Plant(spark, source), warehouse, "downtime_events")
