"""Machine reliability reports: MTBF, MTTR, post-service performance and survival analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide
from millgauge.functions.categories import is_unplanned
from millgauge.functions.measures import mean_from_basis_points, oee_partial_aggregates
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import machine_history
from millgauge.operators.stops import (
    breakdown_gaps,
    categorized_stops,
    sum_stop_minutes_per_run,
    with_last_service,
)
from millgauge.sources.plant import Plant, Source


@job
def mtbf_mttr(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each machine's mean time between failures (MTBF) and mean time to repair (MTTR).

    Every unplanned stop counts as a failure. Runs and stops are aggregated separately to avoid join
    fan-out.
    """
    plant = Plant(spark, source)
    run_totals = plant.runs.groupBy("machine_id").agg(
        F.sum("run_time_min").alias("run_time_min")
    )
    failure_totals = (
        categorized_stops(plant.stops, plant.reasons)
        .filter(is_unplanned())
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("n_failures"), F.sum("duration_min").alias("failure_min")
        )
    )
    machine_ids = plant.machines.select("machine_id")
    machine_totals = (
        machine_ids.join(run_totals, "machine_id", "left")
        .join(failure_totals, "machine_id", "left")
        .fillna(0)
    )
    return machine_totals.withColumns(
        {
            "mtbf_min": safe_divide("run_time_min", "n_failures"),
            "mttr_min": safe_divide("failure_min", "n_failures"),
        }
    )


@job
def service_effect(
    spark: SparkSession, source: Source, max_weeks: int = 8
) -> DataFrame:
    """Compute mean OEE and unplanned downtime by line and weeks since the last service.

    The ``max_weeks`` bucket includes all later weeks. Runs before a machine's first service are
    excluded.
    """
    plant = Plant(spark, source)
    stops = plant.stops
    unplanned_downtime = sum_stop_minutes_per_run(
        categorized_stops(stops, plant.reasons).filter(is_unplanned())
    )
    daily_totals = (
        lookup(
            machine_history(plant.runs, plant.machines), unplanned_downtime, "run_id"
        )
        .groupBy("machine_id", "production_date", "production_line")
        .agg(
            *oee_partial_aggregates(),
            F.sum(F.coalesce("stopped_min", F.lit(0))).alias("unplanned_min")
        )
    )
    post_service_totals = drop_null_rows(
        with_last_service(daily_totals, stops), "last_service_date"
    )
    weeks_since_service = F.floor(
        F.datediff("production_date", "last_service_date") / 7
    )
    week_bucket = F.least(weeks_since_service, F.lit(max_weeks)).alias("weeks_since")
    return post_service_totals.groupBy("production_line", week_bucket).agg(
        F.sum("n_scored").alias("n_runs"),
        mean_from_basis_points(F.sum("oee_points"), F.sum("n_scored")).alias(
            "mean_oee"
        ),
        (F.sum("unplanned_min") / F.sum("n_scored")).alias("mean_unplanned_min"),
    )


@job
def failure_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate, per line, the probability of running a given number of days without a breakdown.

    Uses the Kaplan-Meier estimator. The interval from a machine's last breakdown to its last run is
    right-censored: it counts towards the number at risk, but not as a failure.
    """
    plant = Plant(spark, source)
    machine_lines = drop_null_rows(plant.machines, "production_line").select(
        "machine_id", "production_line"
    )
    last_runs = plant.runs.groupBy("machine_id").agg(
        F.max("production_date").alias("last_run")
    )
    intervals = (
        breakdown_gaps(plant.stops, plant.reasons)
        .join(machine_lines, "machine_id")
        .join(last_runs, "machine_id", "left")
        .select(
            "production_line",
            F.col("gap_days").isNotNull().alias("has_failed"),
            F.coalesce("gap_days", F.datediff("last_run", "production_date")).alias(
                "gap_days"
            ),
        )
    )
    interval_counts = (
        intervals.filter(F.col("gap_days") > 0)
        .groupBy("production_line", F.col("gap_days").cast("bigint").alias("gap_days"))
        .agg(F.count_if("has_failed").alias("n_failed"), F.count("*").alias("n_gaps"))
    )
    line_window = Window.partitionBy("production_line")
    conditional_survival = 1 - F.col("n_failed") / F.col("n_at_risk")
    return (
        interval_counts.withColumn(
            "n_at_risk", F.sum("n_gaps").over(line_window.orderBy(F.desc("gap_days")))
        )
        .filter(F.col("n_failed") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(line_window.orderBy("gap_days")),
        )
        .drop("n_gaps")
    )
