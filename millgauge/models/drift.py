"""Drift and change point detection on each machine's daily OEE.

Both methods process a machine's time series sequentially. Runs are aggregated by day first, so each
series is an array with at most one element per date, and machines are processed in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import array_sum
from millgauge.functions.measures import mean_from_basis_points
from millgauge.jobs import job
from millgauge.operators.runs import aggregate_machine_days
from millgauge.sources.plant import Plant, Source


def _collect_daily_series(machine_days: DataFrame, value: Column) -> DataFrame:
    """Return one row per machine with ``days``, an array of (date, value) sorted by date."""
    day = F.struct(F.col("production_date").alias("date"), value.alias("value"))
    return machine_days.groupBy("machine_id").agg(
        F.sort_array(F.collect_list(day)).alias("days")
    )


@job
def oee_drift_alarms(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 20,
    allowance_points: int = 300,
    alarm_points: int = 5_000,
) -> DataFrame:
    """Emit an alarm when a machine's daily OEE shortfalls accumulate into sustained drift.

    This is a one-sided CUSUM chart in integer basis points of OEE. A machine's first
    ``baseline_days`` working days set its baseline. Each later day adds its shortfall minus the
    allowance to a cumulative sum, which is floored at zero and resets after an alarm.
    """
    plant = Plant(spark, source)
    day_points = F.floor(F.col("oee_points") / F.col("n_scored"))
    series = _collect_daily_series(
        aggregate_machine_days(plant.runs, plant.machines), day_points
    )
    baseline = F.floor(
        array_sum(F.slice("days.value", 1, baseline_days)) / baseline_days
    )

    def make_state(drift: Column, alarms: Column) -> Column:
        return F.struct(drift.cast("bigint").alias("drift"), alarms.alias("alarms"))

    def update_state(state: Column, day: Column) -> Column:
        drift = (
            state["drift"] + F.col("baseline_points") - day["value"] - allowance_points
        )
        alarm = F.struct(
            day["date"].alias("date"), day["value"].alias("day"), drift.alias("drift")
        )
        alarm_state = make_state(F.lit(0), F.array_append(state["alarms"], alarm))
        normal_state = make_state(F.greatest(drift, F.lit(0)), state["alarms"])
        return F.when(drift > alarm_points, alarm_state).otherwise(normal_state)

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<date date, day bigint, drift bigint>>")
    )
    final_state = F.aggregate(
        F.slice("days", baseline_days + 1, F.size("days")), initial_state, update_state
    )
    return (
        series.withColumn("baseline_points", baseline)
        .select("machine_id", "baseline_points", F.inline(final_state["alarms"]))
        .select(
            "machine_id",
            F.col("date").alias("alarm_date"),
            "baseline_points",
            F.col("day").alias("day_points"),
            F.col("drift").alias("drift_points"),
        )
    )


def _optimal_segments(values: Column, min_length: int, penalty: float) -> Column:
    """Return the ``[start, end)`` index pairs of the minimum-cost segmentation of ``values``.

    The cost is the squared deviation from the segment means plus ``penalty`` per segment. It is
    minimized exactly by dynamic programming (optimal partitioning; Jackson et al., 2005).
    """

    def segment_series(series: np.ndarray) -> list[tuple[int, int]]:
        size = len(series)
        if size < min_length:
            return []
        prefix_sums = np.r_[0.0, np.cumsum(series - series.mean())]
        # The total sum of squares is the same for every segmentation, so the cost omits it.
        min_cost = np.r_[0.0, np.full(size, np.inf)]
        last_start = np.zeros(size + 1, dtype=int)
        # End indices less than ``min_length`` apart cannot depend on each other, so solve them
        # in one vectorized step.
        for first_end in range(min_length, size + 1, min_length):
            ends = np.arange(first_end, min(first_end + min_length, size + 1))
            lengths = ends[:, None] - np.arange(first_end)
            costs = (
                min_cost[:first_end]
                + penalty
                - (prefix_sums[ends, None] - prefix_sums[:first_end]) ** 2 / lengths
            )
            costs[lengths < min_length] = np.inf
            min_cost[ends], last_start[ends] = costs.min(axis=1), costs.argmin(axis=1)
        segments, end = [], size
        while end:
            segments.append((int(last_start[end]), end))
            end = segments[-1][0]
        return segments

    @F.arrow_udf("array<array<int>>")
    def segment_batch(batch: pa.Array) -> pa.Array:
        segmentations = [segment_series(series.values.to_numpy()) for series in batch]
        return pa.array(segmentations, pa.list_(pa.list_(pa.int32())))

    return segment_batch(values)


@job
def oee_change_points(
    spark: SparkSession, source: Source, min_days: int = 14, penalty: float = 0.15
) -> DataFrame:
    """Split each machine's history into segments of stable OEE.

    A segment has at least ``min_days`` working days. A higher ``penalty`` requires a larger or
    longer-lasting change to start a new segment.
    """
    plant = Plant(spark, source)
    series = _collect_daily_series(
        aggregate_machine_days(plant.runs, plant.machines), mean_from_basis_points()
    )
    segmented = series.withColumn(
        "bounds", _optimal_segments(F.col("days.value"), min_days, penalty)
    )
    segments = F.transform(
        "bounds", lambda bounds: F.slice("days", bounds[0] + 1, bounds[1] - bounds[0])
    )
    return segmented.select("machine_id", F.explode(segments).alias("period")).select(
        "machine_id",
        F.array_min("period.date").alias("start_date"),
        F.array_max("period.date").alias("end_date"),
        F.size("period").cast("bigint").alias("n_days"),
        (array_sum("period.value") / F.size("period")).alias("segment_oee"),
    )
