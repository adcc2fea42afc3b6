"""Downtime reports by reason, machine and stop duration.

Window functions here run over totals per reason code (dozens per plant), never over raw stops.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide, total, sum_if
from millgauge.functions.categories import is_planned, is_unplanned
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.ordering import Ordering
from millgauge.operators.quantiles import (
    compute_cumulative_counts,
    interpolated_percentile,
)
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.stops import categorized_stops
from millgauge.sources.plant import Plant, Source

PARETO_THRESHOLD = 0.8


def pareto(
    stops: DataFrame, reasons: DataFrame, vital_share: float = PARETO_THRESHOLD
) -> DataFrame:
    """Rank the reason ids in ``stops`` by total downtime, including null and unknown ids.

    ``is_vital`` is true if the cumulative share of higher-ranked reasons is below ``vital_share``.
    """
    reason_totals = stops.groupBy("reason_id").agg(
        F.count("*").alias("n_stops"), total("duration_min").alias("downtime_min")
    )
    minutes = F.col("downtime_min")
    rank_window = Window.orderBy(minutes.desc(), F.col("reason_id").asc_nulls_last())
    cumulative_minutes = F.sum(minutes).over(rank_window)
    total_minutes = F.sum(minutes).over(Window.partitionBy())
    return reason_totals.join(reasons, "reason_id", "left").select(
        *reasons.columns,
        "n_stops",
        "downtime_min",
        F.row_number().over(rank_window).cast("bigint").alias("pareto_rank"),
        safe_divide(minutes, total_minutes).alias("minutes_share"),
        safe_divide(cumulative_minutes, total_minutes).alias("cumulative_share"),
        (safe_divide(cumulative_minutes - minutes, total_minutes) < vital_share).alias(
            "is_vital"
        ),
    )


@job
def downtime_pareto(
    spark: SparkSession, source: Source, vital_share: float = PARETO_THRESHOLD
) -> DataFrame:
    """Rank stop reasons by downtime and flag those that account for most of it."""
    plant = Plant(spark, source)
    return pareto(plant.stops, plant.reasons, vital_share)


@job
def downtime_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split each machine's downtime into planned, unplanned and unclassified minutes."""
    plant = Plant(spark, source)
    machine_downtime = (
        categorized_stops(plant.stops, plant.reasons)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("n_stops"),
            total("duration_min").alias("downtime_min"),
            sum_if(is_planned(), "duration_min").alias("planned_min"),
            sum_if(is_unplanned(), "duration_min").alias("unplanned_min"),
        )
    )
    return machine_downtime.withColumns(
        {
            "other_min": F.col("downtime_min")
            - F.col("planned_min")
            - F.col("unplanned_min"),
            "unplanned_share": safe_divide("unplanned_min", "downtime_min"),
        }
    )


@job
def machine_top_reasons(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return each machine's top stop reasons, with their shares of machine and plant downtime."""
    stops = drop_null_rows(Plant(spark, source).stops, "machine_id", "reason_id")
    minutes = F.col("downtime_min")
    machine_reason_totals = (
        stops.filter(F.col("duration_min") > 0)
        .groupBy("machine_id", "reason_id")
        .agg(F.sum("duration_min").alias("downtime_min"))
    )
    plant_share = F.sum(minutes) / F.sum(F.sum(minutes)).over(Window.partitionBy())
    plant_shares = machine_reason_totals.groupBy("reason_id").agg(
        plant_share.alias("plant_share")
    )
    machine_window = Window.partitionBy("machine_id")
    ranked = machine_reason_totals.withColumns(
        {
            "reason_rank": F.row_number().over(
                machine_window.orderBy(minutes.desc(), "reason_id")
            ),
            "machine_share": minutes / F.sum(minutes).over(machine_window),
        }
    )
    return lookup(
        ranked.filter(F.col("reason_rank") <= top), plant_shares, "reason_id"
    ).select(
        "machine_id",
        F.col("reason_rank").cast("bigint"),
        "reason_id",
        "downtime_min",
        "machine_share",
        "plant_share",
    )


@job
def stop_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90, p99 and maximum stop duration for each reason.

    The percentiles are exact. Durations are whole minutes, so even the most frequent reason is
    reduced to a small histogram before the shuffle.
    """
    stops = Plant(spark, source).stops.filter(F.col("duration_min") > 0)
    histogram = compute_cumulative_counts(
        stops, Ordering(("reason_id",), ("duration_min",))
    )
    return histogram.groupBy("reason_id").agg(
        F.max("n_values").alias("n_stops"),
        *(
            interpolated_percentile("duration_min", p).alias(f"p{p}_min")
            for p in (50, 90, 99)
        ),
        F.max("duration_min").alias("max_min"),
    )
