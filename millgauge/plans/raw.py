"""Raw layer: ingest delivered CSV files into seven typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.jobs import job
from millgauge.operators.profiles import build_manifest
from millgauge.operators.rows import union_by_name
from millgauge.session import run_concurrently
from millgauge.sources.csv_records import (
    accepted,
    validate_records,
    parse_records,
    split_files_into_records,
    filter_rejected,
)
from millgauge.sources.folders import create_scratch_folder
from millgauge.sources.landing import Delivery, land_files
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import RUN_COLUMNS, SOURCE_COLUMNS
from millgauge.sources.warehouse import AUDIT, RAW, Warehouse


def _select_rejects(validated: DataFrame, file_column: str) -> DataFrame:
    return filter_rejected(validated).selectExpr(
        file_column,
        "table_name",
        "record_no",
        "cause",
        "column_name",
        "text AS record_text",
    )


def parse_valid_records(records: DataFrame, table: str) -> DataFrame:
    """Parse one source table's records using its declared schema and return the valid ones."""
    table_records = records.filter(F.col("table_name") == table)
    return accepted(parse_records(table_records, SOURCE_COLUMNS[table]))


def store_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Overwrite the seven raw tables with the records of ``delivery``.

    Valid records are written directly from the files to their table. Rejected records are written
    to the audit table ``load_rejects`` in a cheaper pass that reads only the typed columns. Raises
    ``FileNotFoundError`` if the delivery has no CSV files.
    """
    delivery.require_files()
    records = delivery.records(*SOURCE_COLUMNS)

    def load_table(table: str) -> None:
        warehouse.store(
            RAW,
            table,
            parse_valid_records(records, table).selectExpr(*SOURCE_COLUMNS[table]),
        )

    def quarantine_rejects() -> None:
        rejects = _select_rejects(validate_records(records, SOURCE_COLUMNS), "path")
        warehouse.store(AUDIT, "load_rejects", rejects)

    run_concurrently(
        warehouse.spark,
        [quarantine_rejects, *(partial(load_table, table) for table in SOURCE_COLUMNS)],
    )


def load_raw(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load the CSV files under ``landing_dir`` into the raw tables and return per-table counts."""
    delivery = Delivery(warehouse.spark, landing_dir)
    store_delivery(warehouse, delivery)
    source_files = delivery.listing.filter(F.col("table_name").isin(*SOURCE_COLUMNS))
    source_files = source_files.selectExpr("table_name", "1L AS n_files")
    manifest = build_manifest(warehouse.read_complete(RAW, SOURCE_COLUMNS))
    rejects = warehouse.table(AUDIT, "load_rejects").selectExpr(
        "table_name", "1L AS n_rejected"
    )
    count_columns = ("n_files", "n_rows", "n_rejected", "n_null_cells", "n_text_chars")
    by_table = union_by_name([source_files, manifest, rejects]).groupBy("table_name")
    return by_table.agg(*(total(column).alias(column) for column in count_columns))


def parse_export_files(files: DataFrame, *tables: str) -> DataFrame:
    """Split the ``export_files`` rows named ``TABLE.csv`` into records tagged with ``table_name``.

    Each file's content is read once, by a single task. Use a landing directory for files that are
    too large for one task.
    """
    matching_files = files.filter(
        F.col("file_name").isin([f"{table}.csv" for table in tables])
    )
    table_name = F.substring_index("file_name", ".", 1)
    return split_files_into_records(matching_files.withColumn("table_name", table_name))


@job
def raw_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the delivered files into the seven raw tables and report per-table load counts."""
    landing_dir = create_scratch_folder(spark)
    land_files(Plant(spark, source).export_files, landing_dir)
    return load_raw(warehouse or Warehouse.scratch(spark), landing_dir)


@job
def raw_load_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every site's production run file into typed rows tagged with their delivery folder."""
    records = parse_export_files(Plant(spark, source).export_files, "production_runs")
    return accepted(parse_records(records, RUN_COLUMNS)).selectExpr(
        "folder", *RUN_COLUMNS
    )


@job
def raw_load_rejects(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the delivered records that cannot be loaded, so that sites can resend them.

    The audit table ``rejected_records`` stores each record's original text, location and rejection
    reason.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = parse_export_files(Plant(spark, source).export_files, *SOURCE_COLUMNS)
    rejects = _select_rejects(validate_records(records, SOURCE_COLUMNS), "file_id")
    return warehouse.store(AUDIT, "rejected_records", rejects).drop("record_text")
