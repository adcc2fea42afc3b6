"""Consistency checks for rows that pass the key tests but have conflicting values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.categories import has_invalid_duration
from millgauge.functions.measures import speed_ratio
from millgauge.jobs import job
from millgauge.operators.joins import (
    anti_join,
    with_match_flag,
    lookup,
    semi_join,
    materialize_distinct_keys,
)
from millgauge.operators.rows import drop_null_rows, label_rows, union_by_name
from millgauge.operators.runs import join_machines
from millgauge.operators.stops import sum_stop_minutes_per_run
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import RUN_COLUMNS


def reconcile_runs(
    runs: DataFrame, stops: DataFrame, operators: DataFrame
) -> DataFrame:
    """Return one row per run row and violated rule, with the ``expected`` and ``actual`` values.

    * ``time_balance``: run time must equal planned time minus the run's downtime.
    * ``count_balance``: scrap count must equal total count minus good count.
    * ``good_over_total``: good count must not exceed total count.
    * ``negative_value``: duration and count columns must be non-negative.
    * ``operator_shift``: a known operator must be assigned to the run's shift.

    A rule that evaluates to null is not reported as a violation.
    """
    enriched = lookup(runs, sum_stop_minutes_per_run(stops), "run_id")
    enriched = with_match_flag(enriched, operators, "operator_id", "is_listed")
    enriched = with_match_flag(
        enriched, operators, ["operator_id", "shift_id"], "is_home_shift"
    )

    total = F.col("total_count")
    good = F.col("good_count")
    scrap = F.col("scrap_count")
    run_time = F.col("run_time_min")
    expected_run_time = F.col("planned_time_min") - F.coalesce("stopped_min", F.lit(0))
    min_value = F.least(
        *(name for name, dtype in RUN_COLUMNS.items() if dtype == "bigint")
    )
    is_shift_mismatch = (
        F.col("shift_id").isNotNull() & F.col("is_listed") & ~F.col("is_home_shift")
    )
    rules = {
        "time_balance": (run_time != expected_run_time, expected_run_time, run_time),
        "count_balance": (scrap != total - good, total - good, scrap),
        "good_over_total": (good > total, total, good),
        "negative_value": (min_value < 0, F.lit(0), min_value),
        "operator_shift": (is_shift_mismatch, F.lit(None), F.lit(None)),
    }
    violations = label_rows(
        enriched, "rule_name", {name: rule[0] for name, rule in rules.items()}
    )
    values = F.coalesce(
        *(
            F.when(F.col("rule_name") == name, F.array(expected, actual))
            for name, (_, expected, actual) in rules.items()
        )
    )
    return violations.select(
        "run_id", "rule_name", values[0].alias("expected"), values[1].alias("actual")
    )


def find_mismatched_stops(stops: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per stop row and violated rule.

    ``no_run``: the stop has no matching run. ``machine_differs`` and ``date_differs``: no row of
    its run matches the stop's machine or date. ``bad_duration``: its duration is null or less than
    one minute.
    """
    # Nearly all stops match a run row on all join keys. Anti-join first so that the three lookups
    # cover only the unmatched stops and the runs they reference.
    join_keys = ["run_id", "machine_id", "production_date"]
    unmatched = materialize(
        anti_join(stops.select("event_id", *join_keys), runs, join_keys)
    )
    runs = materialize_distinct_keys(semi_join(runs, unmatched, "run_id"), join_keys)
    unmatched = with_match_flag(unmatched, runs, "run_id", "has_run")
    rules = {"no_run": ~F.col("has_run")}
    for rule, column in (
        ("machine_differs", "machine_id"),
        ("date_differs", "production_date"),
    ):
        unmatched = with_match_flag(
            unmatched, runs, ["run_id", column], f"has_{column}"
        )
        rules[rule] = (
            F.col("has_run") & F.col(column).isNotNull() & ~F.col(f"has_{column}")
        )
    invalid_durations = stops.filter(has_invalid_duration()).withColumn(
        "rule_name", F.lit("bad_duration")
    )
    violations = union_by_name(
        [label_rows(unmatched, "rule_name", rules), invalid_durations]
    )
    return violations.select("event_id", "run_id", "rule_name")


def summarize_masked_performance(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Summarize runs whose performance is defaulted to or capped at 1, by machine id and cause."""
    cycle_time = F.col("ideal_cycle_time_sec")
    run_time = F.col("run_time_min")
    cause = (
        F.when(F.col("is_listed").isNull(), "unknown_machine")
        .when(cycle_time.isNull() | (cycle_time == 0), "no_cycle_time")
        .when(run_time.isNull() | (run_time == 0), "no_run_time")
        .when(F.col("total_count").isNull(), "no_count")
        .when(speed_ratio() > 1, "capped")
    )
    counts = (
        join_machines(runs, machines)
        .groupBy("machine_id", cause.alias("cause"))
        .agg(F.count("*").alias("n_runs"), F.max(speed_ratio()).alias("fastest"))
    )
    runs_per_machine = F.sum("n_runs").over(Window.partitionBy("machine_id"))
    shares = counts.select(
        "machine_id",
        "cause",
        "n_runs",
        (F.col("n_runs") / runs_per_machine).alias("share_of_runs"),
        F.when(F.col("cause") == "capped", F.col("fastest")).alias("max_speed_ratio"),
    )
    return drop_null_rows(shares, "cause")


@job
def dq_run_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs with inconsistent durations, piece counts or operator shift assignments."""
    plant = Plant(spark, source)
    return reconcile_runs(plant.runs, plant.stops, plant.operators)


@job
def dq_stop_run_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find stops that do not match their parent run or have an invalid duration."""
    plant = Plant(spark, source)
    return find_mismatched_stops(plant.stops, plant.runs)


@job
def dq_masked_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report runs that show 100% performance because of missing data or capping."""
    plant = Plant(spark, source)
    return summarize_masked_performance(plant.runs, plant.machines)


@job
def dq_double_booked_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Find machines with more than one run id in the same shift and day."""
    group_keys = ("machine_id", "production_date", "shift_id")
    runs = drop_null_rows(Plant(spark, source).runs, *group_keys, "run_id")
    return (
        runs.select(*group_keys, "run_id")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_run_ids"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .filter(F.col("n_run_ids") > 1)
    )
