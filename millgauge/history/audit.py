"""Audit jobs: run version history, monthly restatements and record arrival lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import sum_if
from millgauge.functions.calendar import month_start, utc_date, year_month
from millgauge.functions.measures import mean_measure
from millgauge.jobs import job
from millgauge.operators.ordering import Ordering
from millgauge.operators.rows import drop_null_rows, get_max_row_per_key, union_by_name
from millgauge.operators.runs import measured_runs
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import RUN_VALUES
from millgauge.sources.warehouse import AUDIT, Warehouse


def _build_export_timeline(exports: DataFrame) -> tuple[DataFrame, Ordering]:
    """Return the max row per run id and ``exported_at``, and their chronological ordering."""
    keyed_exports = drop_null_rows(exports, "run_id")
    ordering = Ordering.of(keyed_exports, ["run_id"], ["exported_at"])
    timeline = get_max_row_per_key(
        ordering.gathered(keyed_exports), ["run_id", "exported_at"], RUN_VALUES
    )
    return timeline, ordering


def run_versions(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of runs, with each version valid until the next one arrives.

    An unchanged resend does not create a new version; reverting to earlier values does.
    """
    timeline, ordering = _build_export_timeline(exports)
    snapshots = timeline.select(
        "run_id", "exported_at", F.struct(*RUN_VALUES).alias("values")
    )
    with_previous = ordering.with_previous(snapshots, "values", "before")
    changes = with_previous.filter(~F.col("values").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = ordering.with_rank(changes, "version_no")
    return ordering.with_next(versions, "exported_at", "valid_to").select(
        "run_id",
        "values.*",
        "version_no",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
    )


@job
def run_version_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store an audit trail of every run, with the validity period of each version."""
    versions = run_versions(Plant(spark, source).run_exports)
    return (warehouse or Warehouse.scratch(spark)).store(
        AUDIT, "run_versions", versions
    )


@job
def month_close_restatement(
    spark: SparkSession, source: Source, closing_day: int = 3
) -> DataFrame:
    """Show where late or corrected runs changed a machine's output after the month was closed.

    A month closes at the start of ``closing_day`` of the next month, in UTC. Each row is checked
    only against its own month's close date, so a single pass over the exports covers all months.
    """
    timeline, ordering = _build_export_timeline(Plant(spark, source).run_exports)
    month = month_start("production_date").alias("month")
    run_output = timeline.select(
        "run_id", "exported_at", "machine_id", month, "good_count"
    )
    versions = drop_null_rows(
        ordering.with_next(run_output, "exported_at", "replaced_at"),
        "machine_id",
        "month",
    )

    close_date = F.last_day("month") + closing_day
    is_final = F.isnull("replaced_at")
    is_current_at_close = (utc_date("exported_at") < close_date) & (
        is_final | (utc_date("replaced_at") >= close_date)
    )
    totals = versions.groupBy("machine_id", "month").agg(
        F.count_if(is_current_at_close).alias("closed_runs"),
        sum_if(is_current_at_close, "good_count").alias("closed_good"),
        F.count_if(is_final).alias("final_runs"),
        sum_if(is_final, "good_count").alias("final_good"),
    )
    restated = totals.filter("closed_runs != final_runs OR closed_good != final_good")
    return restated.select(
        "machine_id", year_month("month").alias("year_month"), *totals.columns[2:]
    )


@job
def resend_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicates and corrections distort each month's published metrics.

    The marts count every exported row. This compares those metrics with the same metrics after
    deduplicating to the latest version of each run. Each row with a null run id counts as a
    separate run.
    """
    plant = Plant(spark, source)
    exports = plant.run_exports
    machines = plant.machines
    latest_runs = get_max_row_per_key(
        drop_null_rows(exports, "run_id"), ["run_id"], ["exported_at", *RUN_VALUES]
    )

    def aggregate_by_month(runs: DataFrame, suffix: str) -> DataFrame:
        return (
            measured_runs(drop_null_rows(runs, "production_date"), machines)
            .groupBy(month_start("production_date").alias("month"))
            .agg(
                F.count("*").alias(f"n_{suffix}"),
                F.sum("good_count").alias(f"good_of_{suffix}"),
                mean_measure("oee").alias(f"oee_of_{suffix}"),
            )
        )

    deduplicated_metrics = aggregate_by_month(
        union_by_name([latest_runs, exports.filter(F.isnull("run_id"))]), "runs"
    )
    count_columns = ["n_rows", "n_runs", "good_of_rows", "good_of_runs"]
    comparison = (
        aggregate_by_month(exports, "rows")
        .join(deduplicated_metrics, "month", "left")
        .fillna(0, count_columns)
    )
    mean_columns = ["oee_of_rows", "oee_of_runs"]
    return comparison.select(
        year_month("month").alias("year_month"), *count_columns, *mean_columns
    )


def _compute_export_lags(exports: DataFrame, key: str) -> DataFrame:
    lag = F.datediff(utc_date(F.min("exported_at")), F.min("production_date"))
    lags = (
        drop_null_rows(exports, key)
        .groupBy(key)
        .agg(lag.cast("bigint").alias("lag_days"))
    )
    return drop_null_rows(lags, "lag_days").drop(key)


@job
def export_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the arrival lag of runs and stops in days, to show when a day's data is complete.

    Each id is counted once, at its first arrival. ``arrived_share`` is the cumulative share of
    records that arrived within ``lag_days``.
    """
    plant = Plant(spark, source)
    lags_by_table = {
        "production_runs": _compute_export_lags(plant.run_exports, "run_id"),
        "downtime_events": _compute_export_lags(plant.stop_exports, "event_id"),
    }
    counts = (
        union_by_name(
            lags.withColumn("source_table", F.lit(table))
            for table, lags in lags_by_table.items()
        )
        .groupBy("source_table", "lag_days")
        .agg(F.count("*").alias("n_records"))
    )
    table_window = Window.partitionBy("source_table")
    n_records = F.sum("n_records")
    cumulative_share = n_records.over(
        table_window.orderBy("lag_days")
    ) / n_records.over(table_window)
    return counts.withColumn("arrived_share", cumulative_share)
