"""Process baselines per machine and product: scrap control limits and demonstrated cycle times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide
from millgauge.functions.measures import has_scrap_rate
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.ordering import Ordering
from millgauge.operators.quantiles import (
    compute_cumulative_counts,
    nearest_rank_percentile,
)
from millgauge.operators.rows import drop_null_rows
from millgauge.sources.plant import Plant, Source

_PROCESS_KEYS = ("machine_id", "product_id")


@job
def scrap_control_chart(
    spark: SparkSession, source: Source, sigmas: float = 3.0, min_runs: int = 20
) -> DataFrame:
    """Return runs whose scrap rate exceeds the upper control limit for their machine and product.

    A limit applies only to groups with at least ``min_runs`` runs and a non-constant scrap rate.
    """
    valid_runs = drop_null_rows(Plant(spark, source).runs, *_PROCESS_KEYS).filter(
        has_scrap_rate()
    )
    runs_with_rate = valid_runs.withColumn(
        "scrap_rate", safe_divide("scrap_count", "total_count")
    )
    rate = F.col("scrap_rate")
    limits = runs_with_rate.groupBy(*_PROCESS_KEYS).agg(
        F.avg(rate).alias("center_rate"),
        (F.avg(rate) + sigmas * F.stddev_samp(rate)).alias("upper_limit"),
        ((F.count("*") >= min_runs) & (F.min(rate) < F.max(rate))).alias("has_limit"),
    )
    runs_with_limits = lookup(
        runs_with_rate, limits.filter("has_limit"), _PROCESS_KEYS, "inner"
    )
    return runs_with_limits.filter(rate > F.col("upper_limit")).select(
        "run_id",
        "production_date",
        *_PROCESS_KEYS,
        "scrap_rate",
        "center_rate",
        "upper_limit"
    )


@job
def demonstrated_cycle_time(
    spark: SparkSession, source: Source, min_runs: int = 10
) -> DataFrame:
    """Compare ideal and observed cycle times for each machine and product.

    ``best_cycle_sec`` is the 10th percentile of observed cycle times. An ideal cycle time that is
    null, non-positive or longer than this overstates performance and is flagged for review.
    """
    plant = Plant(spark, source)
    run_time = F.col("run_time_min")
    total_count = F.col("total_count")
    valid_runs = drop_null_rows(plant.runs, *_PROCESS_KEYS).filter(
        (run_time > 0) & (total_count > 0)
    )
    cycle_times = valid_runs.select(
        *_PROCESS_KEYS, safe_divide(run_time * 60.0, total_count).alias("cycle_sec")
    )
    cycle_ordering = Ordering.of(cycle_times, _PROCESS_KEYS, ["cycle_sec"])
    cycle_stats = (
        compute_cumulative_counts(cycle_ordering.gathered(cycle_times), cycle_ordering)
        .groupBy(*_PROCESS_KEYS)
        .agg(
            F.max("n_values").alias("n_runs"),
            nearest_rank_percentile("cycle_sec", 10).alias("best_cycle_sec"),
            nearest_rank_percentile("cycle_sec", 50).alias("median_cycle_sec"),
        )
        .filter(F.col("n_runs") >= min_runs)
    )
    ideal_cycle_time = F.col("ideal_cycle_time_sec")
    enriched = lookup(
        cycle_stats,
        plant.machines.select("machine_id", ideal_cycle_time),
        "machine_id",
        "inner",
    )
    needs_review = (
        ideal_cycle_time.isNull()
        | (ideal_cycle_time <= 0)
        | (ideal_cycle_time > F.col("best_cycle_sec"))
    )
    return enriched.withColumn("needs_review", needs_review)
