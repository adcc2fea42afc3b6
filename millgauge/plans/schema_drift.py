"""Schema drift detection: compare the inferred and declared schemas of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.csv_text import cast_field
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.plans.raw import parse_export_files
from millgauge.sources.csv_records import with_fields
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import SOURCE_COLUMNS

# A leading zero indicates an id, such as a badge number, and would be lost in a numeric cast.
_IS_NUMBER = r"value RLIKE r'\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z'"

# SQL predicates that check whether a value is valid for each type, narrowest type first.
_TYPE_PREDICATES = {
    "bigint": f"{_IS_NUMBER} AND {cast_field('value', 'bigint')} IS NOT NULL",
    "double": _IS_NUMBER,
    "date": f"{cast_field('value', 'date')} IS NOT NULL",
}


def infer_types(records: DataFrame, *keys: str) -> DataFrame:
    """Return the narrowest ``inferred_type`` that fits all values per ``keys`` and ``column_name``.

    Each key is a column of ``records`` or ``offset``, the column's zero-based position in its file.
    ``first_offset`` is the group's minimum offset. Columns with no values default to ``string``.
    """
    aligned = with_fields(records).filter("is_aligned")
    cells = aligned.select("*", F.posexplode("fields").alias("offset", "value"))
    cells = cells.withColumn("column_name", F.get("header", "offset"))
    has_value = F.expr("record_no > 0 AND value != ''")
    all_match = {
        dtype: F.bool_and(F.when(has_value, F.expr(predicate)))
        for dtype, predicate in _TYPE_PREDICATES.items()
    }
    narrowest_type = F.coalesce(
        *(F.when(all_match[dtype], dtype) for dtype in _TYPE_PREDICATES),
        F.lit("string"),
    )
    return cells.groupBy(*keys, "column_name").agg(
        narrowest_type.alias("inferred_type"), F.min("offset").alias("first_offset")
    )


@job
def csv_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each delivered file's column types and compare them with the declared types.

    Inference uses every non-empty value, without sampling. Columns with no values default to
    ``string``, and ``declared_type`` is null for columns that the source table does not declare.
    """
    records = parse_export_files(Plant(spark, source).export_files, *SOURCE_COLUMNS)
    declared_types = create_literal_df(
        spark,
        {"table_name": "string", "column_name": "string", "declared_type": "string"},
        [
            (table, *column)
            for table in SOURCE_COLUMNS
            for column in SOURCE_COLUMNS[table].items()
        ],
    )
    inferred_types = infer_types(records, "file_id", "table_name", "offset")
    return lookup(inferred_types, declared_types, ["table_name", "column_name"]).select(
        "file_id",
        (F.col("offset") + 1).cast("bigint").alias("column_position"),
        "column_name",
        "inferred_type",
        "declared_type",
    )
