"""Breakdown of planned time by loss type, and the runs and stop reasons with the largest losses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide, total, sum_if
from millgauge.functions.calendar import month_start, year_month
from millgauge.jobs import job
from millgauge.operators.joins import lookup, semi_join
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import machine_history, join_machines
from millgauge.operators.stops import (
    get_top_downtime_reasons,
    aggregate_run_downtime,
    with_downtime,
)
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source


@job
def loss_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Split planned time per line and month into productive time and stop, speed and quality losses.

    All values are in seconds, and the six components sum exactly to ``planned_sec``. Values are not
    clamped: a negative loss indicates an error in the recorded data or the ideal cycle time.
    """
    plant = Plant(spark, source)
    metric_columns = ("planned_time_min", "run_time_min", "total_count", "good_count")
    planned_time, run_time, total_count, good_count = map(F.col, metric_columns)
    ideal_cycle_time = F.col("ideal_cycle_time_sec")
    planned_downtime = F.col("planned_downtime_min")
    unplanned_downtime = F.col("unplanned_downtime_min")
    duration_exprs = {
        "planned_sec": planned_time * 60,
        "planned_stop_sec": planned_downtime * 60,
        "unplanned_stop_sec": unplanned_downtime * 60,
        "other_stop_sec": (
            planned_time - run_time - planned_downtime - unplanned_downtime
        )
        * 60,
        "speed_loss_sec": run_time * 60 - total_count * ideal_cycle_time,
        "quality_loss_sec": (total_count - good_count) * ideal_cycle_time,
        "productive_sec": good_count * ideal_cycle_time,
    }
    valid_runs = join_machines(
        drop_null_rows(plant.runs, "production_date", *metric_columns), plant.machines
    )
    return (
        with_downtime(
            valid_runs.filter(ideal_cycle_time > 0),
            aggregate_run_downtime(plant.stops, plant.reasons),
        )
        .groupBy("production_line", month_start("production_date").alias("month"))
        .agg(*(F.sum(expr).alias(name) for name, expr in duration_exprs.items()))
        .select(
            "production_line", year_month("month").alias("year_month"), *duration_exprs
        )
    )


@job
def worst_runs_drilldown(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return the lowest-OEE runs per line and month, each with its top downtime reason.

    Runs are deduplicated by run id within each line and month, keeping the lowest OEE.
    """
    plant = Plant(spark, source)
    runs = drop_null_rows(
        machine_history(plant.runs, plant.machines), "run_id", "production_line"
    )
    month = month_start("production_date").alias("month")
    deduplicated_runs = runs.groupBy("production_line", month, "run_id").agg(
        F.min("oee").alias("oee")
    )
    # Spark applies the rank limit within each task before shuffling by line and month.
    rank_window = Window.partitionBy("production_line", "month").orderBy(
        "oee", "run_id"
    )
    rank = F.row_number().over(rank_window)
    worst_runs = materialize(
        deduplicated_runs.withColumn("place", rank).filter(F.col("place") <= top)
    )
    top_reasons = get_top_downtime_reasons(semi_join(plant.stops, worst_runs, "run_id"))
    return lookup(worst_runs, top_reasons, "run_id").select(
        "production_line",
        year_month("month").alias("year_month"),
        F.col("place").cast("bigint").alias("worst_rank"),
        "run_id",
        "oee",
        F.coalesce("downtime_min", F.lit(0)).alias("downtime_min"),
        "top_reason_id",
    )


@job
def reason_lost_output(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the good pieces lost to each stop reason, alongside its downtime.

    Downtime is weighted by each machine's observed throughput of good pieces, since a faster machine
    loses more output per minute. ``unvalued_min`` is downtime on machines with unknown throughput.
    """
    plant = Plant(spark, source)
    machine_throughput = (
        plant.runs.filter("run_time_min > 0 AND good_count >= 0")
        .groupBy("machine_id")
        .agg((F.sum("good_count") / F.sum("run_time_min")).alias("pace"))
    )
    downtime = (
        plant.stops.filter("duration_min > 0")
        .groupBy("machine_id", "reason_id")
        .agg(F.sum("duration_min").alias("minutes"))
    )
    losses = (
        lookup(downtime, machine_throughput, "machine_id")
        .groupBy("reason_id")
        .agg(
            F.sum("minutes").alias("downtime_min"),
            sum_if(F.isnull("pace"), "minutes").alias("unvalued_min"),
            total(F.col("minutes") * F.col("pace")).alias("lost_pieces"),
        )
    )
    total_lost_pieces = F.sum("lost_pieces").over(Window.partitionBy())
    return losses.join(plant.reasons, "reason_id", "left").select(
        "reason_id",
        "reason_description",
        *losses.columns[1:],
        safe_divide("lost_pieces", total_lost_pieces).alias("lost_share"),
    )
