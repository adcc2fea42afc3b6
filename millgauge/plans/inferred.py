"""Load CSV files that have no declared schema, inferring their columns and types."""

import re
from collections import defaultdict
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.csv_text import cast_field
from millgauge.jobs import job
from millgauge.operators.profiles import ProfileField, profile_fields
from millgauge.plans.schema_drift import infer_types
from millgauge.session import run_concurrently
from millgauge.sources.csv_records import with_fields
from millgauge.sources.folders import create_scratch_folder
from millgauge.sources.landing import Delivery, land_files
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import Columns
from millgauge.sources.warehouse import AUDIT, RAW, Warehouse

_COUNT_COLUMNS = ("n_rows", "n_rejected", "n_null", "n_distinct", "n_text_chars")
_NAME_COLUMNS = dict.fromkeys(
    ("table_name", "column_name", "data_type", "stored_name"), "string"
)


def to_catalog_name(stem: str) -> str:
    """Return the table name for ``STEM.csv``: the stem if catalog-safe, else a slug plus a hash."""
    if re.fullmatch("[a-z0-9][a-z0-9_]{0,99}", stem):
        return stem
    words = re.findall("[a-z0-9]+", stem.lower()[:80])
    return "_".join([*words, sha256(stem.encode()).hexdigest()[:12]])


def _disambiguate_column_names(columns: Columns) -> list[str]:
    """Return the column names, appending underscores to empty or duplicate ones (ignoring case)."""
    names = {}
    for name in columns:
        while not name or name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())


def _infer_schemas(records: DataFrame) -> dict[str, Columns]:
    schemas = defaultdict(dict)
    inferred_columns = infer_types(records, "table_name").collect()
    for column in sorted(
        inferred_columns, key=lambda column: (column.first_offset, column.column_name)
    ):
        schemas[column.table_name][column.column_name] = column.inferred_type
    return schemas


def _write_raw_table(
    warehouse: Warehouse, records: DataFrame, stem: str, columns: Columns
) -> DataFrame:
    parsed_df = with_fields(
        records.filter((F.col("table_name") == stem) & (F.col("record_no") > 0))
    )
    positions = (F.array_position("header", name).cast("int") - 1 for name in columns)
    fields = (
        F.get("fields", position).alias(f"field_{i}")
        for i, position in enumerate(positions)
    )
    cast_exprs = (
        cast_field(f"field_{i}", dtype) for i, dtype in enumerate(columns.values())
    )
    typed_df = parsed_df.filter("is_aligned").select(*fields).selectExpr(*cast_exprs)
    return warehouse.store(
        RAW, to_catalog_name(stem), typed_df.toDF(*_disambiguate_column_names(columns))
    )


def load_with_inferred_schemas(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Overwrite one raw table per file name under ``landing_dir``, and profile the stored columns.

    A table has the columns of all its files, each with the narrowest type that fits every value.
    Records whose field count differs from their header go to the audit table ``inferred_rejects``.
    """
    spark = warehouse.spark
    delivery = Delivery(warehouse.spark, landing_dir)
    delivery.require_files()
    records = delivery.records()
    malformed_df = with_fields(records.filter("record_no > 0")).filter("NOT is_aligned")
    malformed_df = malformed_df.selectExpr(
        "path", "table_name", "record_no", "text AS record_text"
    )
    write_rejects = partial(warehouse.store, AUDIT, "inferred_rejects", malformed_df)
    schemas, rejects_df = run_concurrently(
        spark, [partial(_infer_schemas, records), write_rejects]
    )
    load_tasks = [
        partial(_write_raw_table, warehouse, records, *schema)
        for schema in schemas.items()
    ]
    tables = dict(zip(schemas, run_concurrently(spark, load_tasks), strict=True))

    columns = [
        (stem, name, dtype, stored_name)
        for stem, df in tables.items()
        for name, (stored_name, dtype) in zip(schemas[stem], df.dtypes, strict=True)
    ]
    report_df = create_literal_df(spark, _NAME_COLUMNS, columns)
    if columns:
        profile_df = profile_fields(
            tables,
            [ProfileField(stem, stored_name) for stem, *_, stored_name in columns],
        )
        profile_df = profile_df.withColumnRenamed("column_name", "stored_name")
        reject_counts_df = rejects_df.groupBy("table_name").agg(
            F.count("*").alias("n_rejected")
        )
        report_df = report_df.join(profile_df, ["table_name", "stored_name"])
        report_df = report_df.join(reject_counts_df, "table_name", "left").fillna(
            0, "n_rejected"
        )
    else:
        report_df = report_df.withColumns(
            dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("bigint"))
        )
    return report_df.select("table_name", "column_name", "data_type", *_COUNT_COLUMNS)


@job
def raw_load_inferred(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load delivered CSV files of any name, inferring their schemas from the file contents."""
    landing_dir = create_scratch_folder(spark)
    land_files(Plant(spark, source).export_files, landing_dir)
    return load_with_inferred_schemas(
        warehouse or Warehouse.scratch(spark), landing_dir
    )
