"""Approximate reports that accept a documented error in exchange for a much cheaper query plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.calendar import month_start, year_month
from millgauge.functions.measures import mean_measure
from millgauge.jobs import job
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import get_scored_runs
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MARTS, Warehouse

# HyperLogLog (HLL) sketches with 2**13 registers take 4 kB and have a standard error of about 1.2%.
SKETCH_LG_K = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing first because sketches skip empty strings, which are valid ids."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_LG_K
    )


def build_reach_sketches(stops: DataFrame) -> DataFrame:
    """Count stops and build mergeable HLL sketches of run and machine ids per reason and month."""
    return (
        drop_null_rows(stops, "reason_id", "production_date")
        .groupBy("reason_id", month_start("production_date").alias("month"))
        .agg(
            F.count("*").alias("n_stops"),
            _distinct_sketch("run_id").alias("runs"),
            _distinct_sketch("machine_id").alias("machines"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from :func:`build_reach_sketches`, per month and overall (``all``)."""

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column)).alias(
            f"approx_{sketch_column}"
        )

    periods = F.explode(F.array(year_month("month"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("reason_id", "period")
        .agg(
            F.sum("n_stops").alias("n_stops"),
            estimate_distinct("runs"),
            estimate_distinct("machines"),
        )
    )


@job
def approx_reason_reach(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate how many distinct runs and machines each stop reason affects, per month and overall.

    The monthly sketches are stored, so any range of months can be queried without rescanning stops.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = build_reach_sketches(Plant(spark, source).stops)
    return estimate_reach(warehouse.store(MARTS, "reason_month_sketches", sketches))


@job
def approx_oee_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p10, p50 and p90 of run OEE for each line and month."""
    plant = Plant(spark, source)
    percentiles = (10, 50, 90)
    estimates = F.percentile_approx(
        "oee", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_scored_runs(drop_null_rows(plant.runs, "production_date"), plant.machines)
        .groupBy("production_line", month_start("production_date").alias("month"))
        .agg(F.count("*").alias("n_runs"), estimates.alias("estimates"))
        .select(
            "production_line",
            year_month("month").alias("year_month"),
            "n_runs",
            *(
                F.col("estimates")[i].alias(f"p{p}_oee")
                for i, p in enumerate(percentiles)
            ),
        )
    )


@job
def approx_kpi_preview(
    spark: SparkSession, source: Source, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate monthly OEE from a random sample of runs, with a 95% margin of error.

    Rows are sampled by hashing the seed, the file path relative to the table, and the row index in
    that file. Duplicate rows are therefore sampled independently, and the same files give the same
    sample on any cluster. For DataFrame sources, sampling depends on a row's position within its
    partition.
    """
    plant = Plant(spark, source)
    relative_path = F.substring_index(
        "_metadata.file_path", "/production_runs.parquet", -1
    )
    normalized_hash = (
        F.xxhash64(F.lit(seed), relative_path, "_metadata.row_index") / 2.0**64 + 0.5
    )
    random_value = (
        normalized_hash if plant.location("production_runs") else F.rand(seed)
    )
    sample = drop_null_rows(
        plant.runs.filter(random_value < fraction), "production_date"
    )
    margin = CONFIDENCE_Z_SCORE * F.stddev_samp("oee") / F.sqrt(F.count("*"))
    return (
        get_scored_runs(sample, plant.machines)
        .groupBy(year_month("production_date").alias("year_month"))
        .agg(
            F.count("*").alias("n_sampled"),
            mean_measure("oee").alias("approx_oee"),
            margin.alias("margin"),
        )
    )
