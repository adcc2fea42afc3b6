"""Transition reports for stop reasons within a run and for products on a machine.

A pooled machine or a catch-all run id can cause heavy data skew, so lag values are computed with
:class:`~millgauge.operators.ordering.Ordering`, which splits large groups into slices.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.categories import is_planned
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.ordering import Ordering
from millgauge.operators.rows import drop_null_rows, get_max_row_per_key
from millgauge.operators.stops import categorized_stops, sum_stop_minutes_per_run
from millgauge.sources.plant import Plant, Source


@job
def reason_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between consecutive stop reasons in a run to identify cascading stops.

    Stops are deduplicated, keeping the latest reason. A ``lift`` above 1 means that the second
    reason occurs more often after the first than after stops in general.
    """
    exports = drop_null_rows(
        Plant(spark, source).stop_exports, "run_id", "event_id", "reason_id"
    )
    ordering = Ordering.of(exports, ["run_id"], ["event_id"])
    stops = get_max_row_per_key(
        ordering.gathered(exports), ["run_id", "event_id"], ["exported_at", "reason_id"]
    ).select("run_id", "event_id", F.col("reason_id").alias("to_reason_id"))
    reason_pairs = ordering.with_previous(stops, "to_reason_id", "from_reason_id")
    transitions = (
        drop_null_rows(reason_pairs, "from_reason_id")
        .groupBy("from_reason_id", "to_reason_id")
        .agg(F.count("*").alias("n_transitions"))
    )
    n_from, n_to, n_total = (
        F.sum("n_transitions").over(Window.partitionBy(*keys))
        for keys in (["from_reason_id"], ["to_reason_id"], [])
    )
    shares = transitions.withColumn("follow_share", F.col("n_transitions") / n_from)
    return shares.withColumn("lift", F.col("follow_share") / (n_to / n_total))


@job
def changeover_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean planned downtime after a changeover for each pair of products.

    Each machine's runs are ordered by date, shift start and run id. All planned stops in the first
    run after a changeover are attributed to that changeover.
    """
    plant = Plant(spark, source)
    order_by = ("production_date", "start_hour", "run_id", "product_id")
    shift_runs = lookup(plant.runs, plant.shifts, "shift_id").select(
        "machine_id", *order_by
    )
    valid_runs = drop_null_rows(shift_runs, *shift_runs.columns)
    ordering = Ordering.of(valid_runs, ["machine_id"], order_by)
    runs = ordering.with_previous(
        ordering.gathered(valid_runs).distinct(), "product_id", "from_product_id"
    )
    changeovers = runs.filter(F.col("from_product_id") != F.col("product_id"))
    planned = sum_stop_minutes_per_run(
        categorized_stops(plant.stops, plant.reasons).filter(is_planned())
    )
    return (
        lookup(changeovers, planned, "run_id")
        .groupBy("from_product_id", F.col("product_id").alias("to_product_id"))
        .agg(
            F.count("*").alias("n_changeovers"),
            F.count_distinct("machine_id").alias("n_machines"),
            (total("stopped_min") / F.count("*")).alias("mean_planned_min"),
        )
    )
