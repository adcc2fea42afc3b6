"""OEE trends for the plant and for each machine.

Runs are aggregated by day or month before any window function is applied. This bounds each
machine's window partition by the number of calendar periods, regardless of its run count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import ratio_sort_key, total
from millgauge.functions.calendar import (
    month_number,
    month_start,
    month_sequence,
    year_month,
)
from millgauge.functions.measures import (
    BASIS_POINTS_PER_UNIT,
    TARGET_OEE,
    mean_measure,
    mean_from_basis_points,
    meets_target,
    oee_partial_aggregates,
    points,
)
from millgauge.jobs import job
from millgauge.operators.joins import with_global_aggregates
from millgauge.operators.ordering import Ordering
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import (
    aggregate_machine_days,
    machine_history,
    measured_runs,
)
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source

MINUTES_PER_DAY = 1440


def _machine_window(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy("machine_id").orderBy(*order_by)


@job
def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly volume and mean OEE over the production period, including idle months."""
    plant = Plant(spark, source)
    runs = drop_null_rows(plant.runs, "production_date")
    monthly_metrics = (
        measured_runs(runs, plant.machines)
        .groupBy(month_start("production_date").alias("month"))
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("total_count").alias("total_count"),
            F.sum("good_count").alias("good_count"),
            mean_measure("oee").alias("mean_oee"),
        )
    )
    bounds = runs.agg(
        F.min("production_date").alias("first"), F.max("production_date").alias("last")
    )
    months = bounds.select(
        F.explode(month_sequence(F.col("first"), F.col("last"))).alias("month")
    )
    count_columns = ["n_runs", "total_count", "good_count"]
    filled = months.join(monthly_metrics, "month", "left").fillna(0, count_columns)
    return filled.select(
        year_month("month").alias("year_month"), *count_columns, "mean_oee"
    )


@job
def rolling_machine_oee(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each machine's daily OEE with rolling 7-day and 28-day means.

    The windows span calendar days, including idle days. All runs are weighted equally.
    """
    plant = Plant(spark, source)

    def rolling_sum(column: str, days: int) -> Column:
        window = _machine_window(F.unix_date("production_date")).rangeBetween(
            1 - days, 0
        )
        return F.sum(column).over(window)

    return aggregate_machine_days(plant.runs, plant.machines).select(
        "machine_id",
        "production_date",
        mean_from_basis_points().alias("day_oee"),
        mean_from_basis_points(
            rolling_sum("oee_points", 7), rolling_sum("n_scored", 7)
        ).alias("oee_7d"),
        mean_from_basis_points(
            rolling_sum("oee_points", 28), rolling_sum("n_scored", 28)
        ).alias("oee_28d"),
        rolling_sum("n_scored", 28).alias("n_runs_28d"),
    )


@job
def machine_month_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each machine's OEE month over month, year over year and within its production line.

    Machines with exactly the same mean share a ``line_rank``. The rank is null if the line is null.
    """
    plant = Plant(spark, source)
    month = month_start("production_date").alias("month")
    history = machine_history(plant.runs, plant.machines)
    totals = history.groupBy("machine_id", "production_line", month).agg(
        *oee_partial_aggregates()
    )

    def lag_oee(months: int) -> Column:
        window = _machine_window(month_number("month")).rangeBetween(-months, -months)
        return F.first(mean_from_basis_points()).over(window)

    comparison = materialize(
        totals.select(
            "machine_id",
            year_month("month").alias("year_month"),
            "production_line",
            mean_from_basis_points().alias("mean_oee"),
            lag_oee(1).alias("prev_month_oee"),
            lag_oee(12).alias("prev_year_oee"),
            ratio_sort_key(-F.col("oee_points"), "n_scored").alias("best_first"),
        )
    )
    ordering = Ordering.of(
        comparison, ["production_line", "year_month"], ["best_first"]
    )
    ranked = ordering.with_rank(comparison, "line_rank").drop("best_first")
    has_line = F.col("production_line").isNotNull()
    return ranked.withColumn("line_rank", F.when(has_line, F.col("line_rank")))


@job
def below_target_streaks(
    spark: SparkSession, source: Source, target: float = TARGET_OEE, min_days: int = 5
) -> DataFrame:
    """Find streaks of consecutive working days on which a machine's OEE was below the target.

    Idle days neither break nor extend a streak.
    """
    plant = Plant(spark, source)
    window = _machine_window("production_date")
    # Gaps and islands: the running count of on-target days is constant within a streak.
    machine_days = aggregate_machine_days(plant.runs, plant.machines).withColumns(
        {
            "streak": F.count_if(meets_target(target)).over(window),
            "is_last": F.lead("production_date").over(window).isNull(),
        }
    )
    return (
        machine_days.filter(~meets_target(target))
        .groupBy("machine_id", "streak")
        .agg(
            F.min("production_date").alias("start_date"),
            F.max("production_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("streak")
    )


def _build_machine_calendar(machines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per machine and month, counting the month's days in the production period."""
    period = {
        "first_day": F.min("production_date"),
        "last_day": F.max("production_date"),
    }
    months = month_sequence(F.col("first_day"), F.col("last_day"))
    n_days = F.datediff(
        F.least(F.last_day("month"), "last_day"), F.greatest("month", "first_day")
    )
    return (
        with_global_aggregates(machines.select("machine_id"), runs, **period)
        .withColumn("month", F.explode(months))
        .select(
            "machine_id", "month", (n_days + 1).cast("bigint").alias("calendar_days")
        )
    )


@job
def machine_calendar_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly calendar utilization and TEEP for each machine, including idle months.

    ``utilization`` is the scheduled share of calendar time. ``teep`` (total effective equipment
    performance) is the share spent making good pieces at the ideal rate.
    """
    plant = Plant(spark, source)
    runs = drop_null_rows(plant.runs, "production_date")
    machines = plant.machines
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.day("production_date")
    )
    weighted_oee = points("oee") * F.col("planned_time_min").cast("double")
    usage = (
        measured_runs(runs, machines)
        .groupBy("machine_id", month_start("production_date").alias("month"))
        .agg(
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("active_days"),
            total("planned_time_min").alias("planned_min"),
            (total(weighted_oee) / BASIS_POINTS_PER_UNIT).alias("productive_min"),
        )
    )
    months = (
        _build_machine_calendar(machines, runs)
        .join(usage, ["machine_id", "month"], "left")
        .fillna(0)
    )
    calendar_min = F.col("calendar_days") * MINUTES_PER_DAY
    return months.select(
        "machine_id",
        year_month("month").alias("year_month"),
        "calendar_days",
        "active_days",
        (F.col("planned_min") / calendar_min).alias("utilization"),
        (F.col("productive_min") / calendar_min).alias("teep"),
    )
