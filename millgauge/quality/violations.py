"""Reports of the keys, rows and values that fail data tests and need to be corrected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.categories import is_planned, is_unplanned
from millgauge.functions.measures import has_availability, has_quality, is_scored
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.profiles import (
    ProfileField,
    build_field_metadata,
    count_values,
)
from millgauge.operators.rows import drop_null_rows, label_rows, union_by_name
from millgauge.sources.plant import Plant, Source

# Source table and primary key of each mart whose key is not enforced upstream.
KEYED_MODELS = {
    "dim_operators": ("operators", "operator_id"),
    "fct_production": ("production_runs", "run_id"),
    "fct_downtime": ("downtime_events", "event_id"),
}

# Every foreign key among the source tables, whether or not a declared test covers it.
FOREIGN_KEYS = (
    ProfileField("production_runs", "machine_id", "machines"),
    ProfileField("production_runs", "product_id", "products"),
    ProfileField("production_runs", "operator_id", "operators"),
    ProfileField("production_runs", "shift_id", "shifts"),
    ProfileField("downtime_events", "machine_id", "machines"),
    ProfileField("downtime_events", "reason_id", "downtime_reasons"),
    ProfileField("downtime_events", "run_id", "production_runs"),
    ProfileField("operators", "shift_id", "shifts"),
)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null values of ``key`` with their total and distinct row counts."""
    versions = (
        drop_null_rows(df, key).groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    )
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


@job
def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List keys that fail a uniqueness test, distinguishing exact duplicates from conflicts."""
    plant = Plant(spark, source)
    return union_by_name(
        find_duplicate_keys(plant.table(table), key).select(
            F.lit(model).alias("model_name"), "*"
        )
        for model, (table, key) in KEYED_MODELS.items()
    )


def _label_missing_component() -> Column:
    missing_component = F.when(has_quality(), "availability").when(
        has_availability(), "quality"
    )
    return missing_component.otherwise("both")


@job
def dq_null_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the rows that fail a not-null test, including the cause of each null OEE."""
    plant = Plant(spark, source)
    violations = []
    for model, (table, key) in KEYED_MODELS.items():
        tests = {key: F.isnull(key)}
        if table == "production_runs":
            tests |= {"machine_id": F.isnull("machine_id"), "oee": ~is_scored()}
        null_rows = label_rows(plant.table(table), "column_name", tests)
        violations.append(
            null_rows.withColumns({"model_name": F.lit(model), "row_id": F.col(key)})
        )
    cause = F.when(F.col("column_name") == "oee", _label_missing_component()).alias(
        "cause"
    )
    return union_by_name(violations).select(
        "model_name", "column_name", "row_id", "production_date", cause
    )


@job
def dq_unaccepted_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Find reason categories that are neither planned nor unplanned, with their total downtime."""
    plant = Plant(spark, source)
    downtime_by_reason = plant.stops.groupBy("reason_id").agg(
        F.count("*").alias("n_stops"), F.sum("duration_min").alias("downtime_min")
    )
    invalid_reasons = plant.reasons.filter(~is_planned() & ~is_unplanned())
    return (
        lookup(invalid_reasons, downtime_by_reason, "reason_id")
        .groupBy("reason_category")
        .agg(
            F.count("*").alias("n_reasons"),
            total("n_stops").alias("n_stops"),
            total("downtime_min").alias("downtime_min"),
        )
    )


@job
def dq_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the foreign key values that have no parent row, with a row count for each."""
    tables = Plant(spark, source).tables()
    orphans = count_values(tables, FOREIGN_KEYS, by_column=["downtime_events"]).filter(
        "is_orphan"
    )
    model_by_table = {table: model for model, (table, _) in KEYED_MODELS.items()}
    field_metadata = build_field_metadata(tables, FOREIGN_KEYS).replace(
        model_by_table, subset="table_name"
    )
    return orphans.join(field_metadata, "field_no").select(
        F.col("table_name").alias("model_name"),
        "column_name",
        F.col("text").alias("orphan_value"),
        "n_rows",
    )
