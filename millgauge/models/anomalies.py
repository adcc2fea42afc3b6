"""Detect anomalous runs by comparing them with their machine's baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import array_sum, safe_divide
from millgauge.functions.measures import speed_ratio
from millgauge.jobs import job
from millgauge.operators.joins import lookup, with_global_aggregates
from millgauge.operators.ordering import Ordering
from millgauge.operators.quantiles import (
    compute_cumulative_counts,
    interpolated_percentile,
)
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import join_machines
from millgauge.operators.stops import aggregate_run_downtime, with_downtime
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MODELS, Warehouse

SIGNALS = ("speed", "scrap", "planned_stops", "unplanned_stops")

# Signals are binned on an asinh scale: bins are 0.001 wide near zero and 0.1% of the value far
# from it. This keeps histograms small regardless of the magnitude of the values.
BINS_PER_UNIT = 1_000
# Standard deviations between the 10th and 90th percentiles of a normal distribution.
DECILE_SPAN = 2.563
# Lower bound on the spread, both as an absolute value and as a fraction of the median.
MIN_SPREAD = 0.01


def _signed_sqrt(ratio: Column) -> Column:
    """Apply a signed square root, which makes right-skewed loss ratios nearly symmetric."""
    return F.signum(ratio) * F.sqrt(F.abs(ratio))


def compute_run_signals(plant: Plant) -> DataFrame:
    """Compute the :data:`SIGNALS` for every run row. A signal is null if an input is missing."""
    runs_with_downtime = with_downtime(
        plant.runs, aggregate_run_downtime(plant.stops, plant.reasons)
    )
    return join_machines(runs_with_downtime, plant.machines).select(
        "run_id",
        "production_date",
        "machine_id",
        F.when(F.col("ideal_cycle_time_sec") > 0, speed_ratio()).alias("speed"),
        _signed_sqrt(safe_divide("scrap_count", "total_count")).alias("scrap"),
        _signed_sqrt(safe_divide("planned_downtime_min", "planned_time_min")).alias(
            "planned_stops"
        ),
        _signed_sqrt(safe_divide("unplanned_downtime_min", "planned_time_min")).alias(
            "unplanned_stops"
        ),
    )


def compute_baseline_profiles(signals: DataFrame, min_runs: int) -> DataFrame:
    """Build a per-machine map from each signal to its ``centre`` and ``spread``.

    Uses the median and interdecile range because the outliers being detected would distort a mean.
    A machine needs at least ``min_runs`` values for a signal to be included. The row with a null
    ``machine_id`` is the plant-wide baseline.
    """
    group_key = F.explode(F.array_distinct(F.array("machine_id", F.lit(None))))
    values = drop_null_rows(
        signals.unpivot("machine_id", SIGNALS, "signal", "value"), "value"
    )
    binned = F.sinh(F.rint(F.asinh("value") * BINS_PER_UNIT) / BINS_PER_UNIT)
    histograms = compute_cumulative_counts(
        values.select(group_key.alias("machine_id"), "signal", binned.alias("value")),
        Ordering(("machine_id", "signal"), ("value",)),
    )
    p10, median, p90 = (
        interpolated_percentile("value", percent) for percent in (10, 50, 90)
    )
    spread = F.greatest(
        (p90 - p10) / DECILE_SPAN, F.lit(MIN_SPREAD), MIN_SPREAD * F.abs(median)
    )
    return (
        histograms.filter((F.col("n_values") >= min_runs) | F.isnull("machine_id"))
        .groupBy("machine_id", "signal")
        .agg(F.struct(median.alias("centre"), spread.alias("spread")).alias("usual"))
        .groupBy("machine_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "usual"))).alias(
                "usual"
            )
        )
    )


def score_anomalies(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each run's robust z-scores, their Euclidean norm and the most anomalous signal."""
    plant_profile = profiles.filter(F.isnull("machine_id"))
    joined = lookup(signals, profiles, "machine_id")
    joined = with_global_aggregates(joined, plant_profile, plant=F.first("usual"))

    def compute_z_score(signal: str) -> Column:
        baseline = F.coalesce(F.col("usual")[signal], F.col("plant")[signal])
        return ((F.col(signal) - baseline["centre"]) / baseline["spread"]).alias(
            f"{signal}_z"
        )

    run_cols = ("run_id", "production_date", "machine_id")
    z_scores = joined.select(*run_cols, *map(compute_z_score, SIGNALS))
    squares = [F.col(f"{signal}_z") ** 2 for signal in SIGNALS]
    max_square = F.greatest(*squares)
    norm = F.sqrt(array_sum(F.array_compact(F.array(*squares))))
    main_signal = F.coalesce(
        *(F.when(square == max_square, name) for name, square in zip(SIGNALS, squares))
    )
    return z_scores.withColumns(
        {
            "anomaly_score": F.when(max_square.isNotNull(), norm),
            "main_signal": main_signal,
        }
    )


@job
def run_anomaly_scores(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    min_runs: int = 30,
    threshold: float = 5.0,
) -> DataFrame:
    """Fit per-machine baselines for speed, scrap and stops, and give every run an anomaly score.

    Unknown machines and those with fewer than ``min_runs`` runs fall back to the plant-wide
    baseline. The default ``threshold`` has a false positive rate of about 1 in 20,000 runs.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    signals = materialize(compute_run_signals(Plant(spark, source)))
    profiles = warehouse.store(
        MODELS, "machine_profiles", compute_baseline_profiles(signals, min_runs)
    )
    scored = score_anomalies(signals, profiles)
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > threshold)
