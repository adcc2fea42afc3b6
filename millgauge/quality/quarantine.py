"""Publish the runs that pass the production fact's tests and quarantine the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.jobs import job
from millgauge.operators.joins import with_match_flag
from millgauge.operators.rows import union_by_name
from millgauge.operators.runs import measured_runs
from millgauge.operators.stops import aggregate_run_downtime, with_downtime
from millgauge.plans.marts import MART_COLUMNS
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MARTS, Warehouse

_FACT_COLUMNS = list(MART_COLUMNS["fct_production"])


def _is_orphan_key(key: str, match_flag: str) -> Column:
    return F.expr(f"{key} IS NOT NULL AND {match_flag} IS NOT TRUE")


def validate_production_fact(plant: Plant) -> DataFrame:
    """Build the production fact with a ``failed_tests`` column listing the tests each row fails."""
    runs = plant.runs
    # Join duplicate ids to the downtime totals first so the wide run rows are shuffled only once.
    duplicate_ids = (
        runs.groupBy("run_id").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    run_stats = aggregate_run_downtime(plant.stops, plant.reasons).join(
        duplicate_ids, "run_id", "full"
    )
    fact = measured_runs(with_downtime(runs, run_stats), plant.machines)
    fact = with_match_flag(fact, plant.products, "product_id", "knows_product")
    fact = with_match_flag(fact, plant.operators, "operator_id", "knows_operator")
    tests = {
        "null_run_id": F.isnull("run_id"),
        "repeated_run_id": F.isnotnull("n_rows"),
        "null_machine": F.isnull("machine_id"),
        "unknown_machine": _is_orphan_key("machine_id", "is_listed"),
        "unknown_product": _is_orphan_key("product_id", "knows_product"),
        "unknown_operator": _is_orphan_key("operator_id", "knows_operator"),
        "null_oee": F.isnull("oee"),
    }
    failed_tests = F.concat_ws(
        ",", *(F.when(has_failed, name) for name, has_failed in tests.items())
    )
    return fact.select(
        *_FACT_COLUMNS, F.nullif(failed_tests, F.lit("")).alias("failed_tests")
    )


@job
def fct_production_quarantine(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the runs that pass their tests and quarantine the rest with their failure reasons.

    A single write overwrites both marts, ``fct_production_checked_published`` and
    ``fct_production_checked_quarantined``. The result lists the destination of each stored row.
    """
    validated = validate_production_fact(Plant(spark, source))
    destination = F.when(F.isnull("failed_tests"), "published").otherwise("quarantined")
    marts = (warehouse or Warehouse.scratch(spark)).store_split(
        MARTS,
        "fct_production_checked",
        validated.withColumn("destination", destination),
        by="destination",
        parts={"published": _FACT_COLUMNS, "quarantined": validated.columns},
    )
    combined = union_by_name(
        df.withColumn("destination", F.lit(name)) for name, df in marts.items()
    )
    return combined.select(
        "run_id", "production_date", "machine_id", "failed_tests", "destination"
    )
