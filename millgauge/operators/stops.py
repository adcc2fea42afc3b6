"""Stop categorization, downtime totals per run, and breakdown and service dates.

Any ``scope_cols``, such as the site, are included in the join key.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total, sum_if
from millgauge.functions.categories import (
    is_breakdown,
    is_planned,
    is_service,
    is_unplanned,
)
from millgauge.operators.joins import lookup, salted_lookup
from millgauge.operators.rows import drop_null_rows, union_by_name

DOWNTIME_COLUMNS = ("downtime_min", "planned_downtime_min", "unplanned_downtime_min")


def _machine_date_window() -> WindowSpec:
    return Window.partitionBy("machine_id").orderBy("production_date")


def categorized_stops(
    stops_df: DataFrame, reasons_df: DataFrame, *scope_cols: str
) -> DataFrame:
    """Add ``reason_category`` to every stop, or null if the reason is unknown."""
    join_keys = [*scope_cols, "reason_id"]
    return lookup(stops_df, reasons_df.select(*join_keys, "reason_category"), join_keys)


def sum_stop_minutes_per_run(stops_df: DataFrame) -> DataFrame:
    """Sum stop durations per run id as ``stopped_min``."""
    run_stops_df = drop_null_rows(stops_df, "run_id")
    return run_stops_df.groupBy("run_id").agg(
        total("duration_min").alias("stopped_min")
    )


def get_top_downtime_reasons(stops_df: DataFrame) -> DataFrame:
    """Return each run's ``downtime_min`` and ``top_reason_id``, the reason with the most downtime.

    Ties are broken by the smallest id. The reason is null if none of the run's stops has one.
    """
    reason_totals_df = stops_df.groupBy("run_id", "reason_id").agg(
        total("duration_min").alias("minutes")
    )
    sort_key = F.when(
        F.col("reason_id").isNotNull(), F.struct(-F.col("minutes"), "reason_id")
    )
    return reason_totals_df.groupBy("run_id").agg(
        F.sum("minutes").alias("downtime_min"),
        F.min(sort_key)["reason_id"].alias("top_reason_id"),
    )


def aggregate_run_downtime(
    stops_df: DataFrame, reasons_df: DataFrame, *scope_cols: str
) -> DataFrame:
    """Sum total, planned and unplanned minutes per run. Other categories add to the total only."""
    return (
        categorized_stops(drop_null_rows(stops_df, "run_id"), reasons_df, *scope_cols)
        .groupBy(*scope_cols, "run_id")
        .agg(
            total("duration_min").alias("downtime_min"),
            sum_if(is_planned(), "duration_min").alias("planned_downtime_min"),
            sum_if(is_unplanned(), "duration_min").alias("unplanned_downtime_min"),
        )
    )


def with_downtime(
    runs_df: DataFrame, downtime_df: DataFrame, *scope_cols: str
) -> DataFrame:
    """Add the :func:`aggregate_run_downtime` totals to each run, or 0 for a run without stops."""
    zero_filled_cols = {name: F.coalesce(name, F.lit(0)) for name in DOWNTIME_COLUMNS}
    return salted_lookup(runs_df, downtime_df, [*scope_cols, "run_id"]).withColumns(
        zero_filled_cols
    )


def filter_breakdowns(stops_df: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Return the breakdown stops with a non-null machine id."""
    return categorized_stops(drop_null_rows(stops_df, "machine_id"), reasons_df).filter(
        is_breakdown()
    )


def breakdown_gaps(stops_df: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Return one row per machine and breakdown date, with ``gap_days`` to the next one, if any."""
    breakdowns_df = drop_null_rows(
        filter_breakdowns(stops_df, reasons_df), "production_date"
    )
    dates_df = breakdowns_df.select("machine_id", "production_date").distinct()
    next_date = F.lead("production_date").over(_machine_date_window())
    return dates_df.withColumn("gap_days", F.datediff(next_date, "production_date"))


def get_service_dates(stops_df: DataFrame) -> DataFrame:
    """Return the machine id and date of each periodic service stop where both are non-null."""
    services_df = drop_null_rows(
        stops_df.filter(is_service()), "machine_id", "production_date"
    )
    return services_df.select("machine_id", "production_date")


def with_last_service(machine_days_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Add ``last_service_date``: the machine's latest service on or before each date, if any.

    ``machine_days_df`` has one row per machine and production date. This as-of join uses a union
    and a window to avoid pairing each date with every earlier service.
    """
    services_df = (
        get_service_dates(stops_df)
        .distinct()
        .withColumn("serviced_on", F.col("production_date"))
    )
    last_service_date = F.max("serviced_on").over(_machine_date_window())
    timeline_df = union_by_name([machine_days_df, services_df]).withColumn(
        "last_service_date", last_service_date
    )
    return timeline_df.filter(F.col("serviced_on").isNull()).drop("serviced_on")
