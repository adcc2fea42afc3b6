"""OEE measures per production run, and daily aggregates per machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.functions import measures
from millgauge.operators.joins import lookup
from millgauge.operators.rows import drop_null_rows


def join_machines(df: DataFrame, machines_df: DataFrame, *scope_cols: str) -> DataFrame:
    """Add the production line, ideal cycle time and ``is_listed``; all null for unknown machines.

    Any ``scope_cols`` are included in the join key.
    """
    join_keys = [*scope_cols, "machine_id"]
    is_listed = F.lit(True).alias("is_listed")
    lookup_df = machines_df.select(
        *join_keys, "production_line", "ideal_cycle_time_sec", is_listed
    )
    return lookup(df, lookup_df, join_keys)


def measured_runs(
    runs_df: DataFrame, machines_df: DataFrame, *scope_cols: str
) -> DataFrame:
    """Add machine attributes, availability, performance, quality and OEE to every run."""
    components = {
        "availability": measures.availability(),
        "performance": measures.performance(),
        "quality": measures.quality(),
    }
    measures_df = join_machines(runs_df, machines_df, *scope_cols).withColumns(
        components
    )
    return measures_df.withColumn("oee", measures.oee())


def get_scored_runs(runs_df: DataFrame, machines_df: DataFrame) -> DataFrame:
    """Return the :func:`measured_runs` with a non-null OEE."""
    return measured_runs(runs_df.filter(measures.is_scored()), machines_df)


def machine_history(runs_df: DataFrame, machines_df: DataFrame) -> DataFrame:
    """Return scored runs with a date and a known machine, as input for per-machine time series."""
    return get_scored_runs(
        drop_null_rows(runs_df, "production_date"), machines_df
    ).filter("is_listed")


def aggregate_machine_days(runs_df: DataFrame, machines_df: DataFrame) -> DataFrame:
    """Aggregate ``oee_points`` and ``n_scored`` per known machine and production date.

    The result has one row per machine and day regardless of the number of runs, so per-machine
    windows and arrays stay small.
    """
    history_df = machine_history(runs_df, machines_df)
    return history_df.groupBy("machine_id", "production_date").agg(
        *measures.oee_partial_aggregates()
    )
