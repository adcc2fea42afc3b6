"""Freshness checks for data that has not arrived, which row-level tests cannot detect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.rows import drop_null_rows
from millgauge.sources.plant import Plant, Source

# A date with no other production date within this many days is treated as a clock error.
OUTLIER_GAP_DAYS = 7


def get_working_days(runs: DataFrame) -> DataFrame:
    """Return distinct non-outlier production dates, with ``days_after`` counting the later ones."""
    day = F.col("production_date")
    date_window = Window.orderBy("production_date")
    gaps = (
        F.abs(F.datediff(day, offset_fn(day).over(date_window)))
        for offset_fn in (F.lag, F.lead)
    )
    dates = drop_null_rows(runs, "production_date").select(day).distinct()
    working_days = dates.withColumn("gap", F.least(*gaps)).filter(
        F.col("gap") <= OUTLIER_GAP_DAYS
    )
    recency_rank = F.row_number().over(Window.orderBy(day.desc())).cast("bigint")
    return working_days.select(day, (recency_rank - 1).alias("days_after"))


@job
def dq_silent_machines(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Find known machines whose time since the last run exceeds their longest previous gap.

    Such a machine is either out of service, or its terminal has stopped exporting and it is missing
    from the plant's metrics. Gaps are measured in the plant's working days, so non-working days and
    outlier dates do not count. Only machines inactive for at least ``min_days`` are reported.
    """
    plant = Plant(spark, source)
    machine_days = plant.runs.select("machine_id", "production_date").distinct()
    machine_window = Window.partitionBy("machine_id").orderBy("production_date")
    gap_days = F.lag("days_after").over(machine_window) - F.col("days_after") - 1
    inactive_days = F.col("silent_days")
    return (
        lookup(machine_days, get_working_days(machine_days), "production_date", "inner")
        .withColumn("pause", F.coalesce(gap_days, F.lit(0)))
        .groupBy("machine_id")
        .agg(
            F.max("production_date").alias("last_run_date"),
            F.min("days_after").alias("silent_days"),
            F.max("pause").alias("longest_pause_days"),
        )
        .filter(
            (inactive_days > F.col("longest_pause_days")) & (inactive_days >= min_days)
        )
        .join(plant.machines, "machine_id")
        .select(
            "machine_id",
            "production_line",
            "last_run_date",
            inactive_days,
            "longest_pause_days",
        )
    )
