"""Streaming metrics that handle arbitrarily late data: daily OEE, weekly Pareto, feed quality."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.calendar import utc_date, week_start
from millgauge.functions.categories import has_invalid_duration
from millgauge.functions.measures import (
    mean_from_basis_points,
    meets_target,
    oee_partial_aggregates,
)
from millgauge.jobs import job
from millgauge.operators.joins import with_match_flag
from millgauge.operators.rows import drop_null_rows, union_by_name
from millgauge.operators.runs import measured_runs
from millgauge.operators.versions import get_newer_versions
from millgauge.sources.batch_table import BatchTable
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import to_ddl
from millgauge.sources.warehouse import Warehouse
from millgauge.streaming.live import Feed, LiveTable, create_upsert_table
from millgauge.streaming.replay import replay_and_read

# Columns used to compare versions of a stop, in order of precedence.
_VERSION_COLUMNS = {
    "exported_at": "timestamp",
    "production_date": "date",
    "reason_id": "string",
    "duration_min": "bigint",
}
_WEEK_COLUMNS = {
    "week_start": "date",
    "reason_id": "string",
    "n_stops": "bigint",
    "downtime_min": "bigint",
    "week_rank": "bigint",
}


def daily_oee(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Aggregate run count, good count and mean OEE per machine id and production date.

    A late run may update any past day, so there is no watermark. The state is four numbers per key.
    """
    key_cols = ("machine_id", "production_date")
    totals_df = (
        measured_runs(drop_null_rows(feed.runs, *key_cols), plant.machines)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_runs"),
            total("good_count").alias("good_count"),
            *oee_partial_aggregates(),
        )
    )
    daily_df = totals_df.withColumns(
        {"mean_oee": mean_from_basis_points(), "meets_target": meets_target()}
    )
    return create_upsert_table(
        daily_df.drop("oee_points", "n_scored"), folder, key_cols
    )


def _to_signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return deltas that add (+1) or retract (-1) each stop version for its week and reason."""
    return drop_null_rows(versions_df, "production_date", "reason_id").select(
        week_start("production_date").alias("week_start"),
        "reason_id",
        F.lit(sign).alias("n_stops"),
        (F.col("duration_min") * sign).alias("downtime_min"),
    )


def _rank_weekly_totals(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy("week_start", "reason_id").agg(
        total("n_stops").alias("n_stops"), total("downtime_min").alias("downtime_min")
    )
    sort_cols = (F.col("n_stops") == 0, F.desc("downtime_min"), "reason_id")
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(*sort_cols))
    return totals_df.withColumn("week_rank", rank.cast("bigint"))


def weekly_pareto(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Maintain stop count, downtime and rank per week and reason from each stop's latest version.

    A streaming aggregation cannot retract rows, so each micro-batch first stores its new versions
    along with those they replace, then applies the deltas to the affected weeks. A reason whose
    last stop is retracted stays stored with zero totals and is filtered out on read.
    """
    columns = {
        "event_id": "string",
        **_VERSION_COLUMNS,
        "replaced": f"struct<{to_ddl(_VERSION_COLUMNS)}>",
    }
    versions_table = BatchTable(
        feed.spark, f"{folder}/versions", columns, key=["event_id"]
    )
    weekly_table = BatchTable(
        feed.spark, f"{folder}/table", _WEEK_COLUMNS, key=["week_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = versions_table.candidates(batch_df, ["event_id"])
        versions_table.commit(
            batch_id,
            get_newer_versions(
                batch_df, existing_df, "event_id", list(_VERSION_COLUMNS)
            ),
        )
        changes_df = versions_table.changes(batch_id)
        deltas_df = union_by_name(
            [
                _to_signed_deltas(changes_df, +1),
                _to_signed_deltas(changes_df.select("replaced.*"), -1),
            ]
        )
        weekly_table.commit(
            batch_id,
            _rank_weekly_totals(
                union_by_name([weekly_table.read(keys_of=deltas_df), deltas_df])
            ),
        )

    def read_ranking() -> DataFrame:
        return weekly_table.read().filter("n_stops > 0")

    stops_with_id_df = drop_null_rows(feed.stops, "event_id").select(
        "event_id", *_VERSION_COLUMNS
    )
    return LiveTable(
        read_ranking, stops_with_id_df, folder, process_batch, reads_history=True
    )


def feed_quality(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Count stop rows that fail each quality check, and those that pass all, per arrival date."""
    stops_df = with_match_flag(
        feed.stops, plant.machines, "machine_id", "knows_machine"
    )
    stops_df = with_match_flag(stops_df, plant.reasons, "reason_id", "knows_reason")
    failure_conditions = {
        "n_null_id": F.isnull("event_id"),
        "n_unknown_machine": F.isnotnull("machine_id") & ~F.col("knows_machine"),
        "n_unknown_reason": F.isnotnull("reason_id") & ~F.col("knows_reason"),
        "n_bad_duration": has_invalid_duration(),
    }
    counts_df = stops_df.groupBy(utc_date("exported_at").alias("export_date")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.count_if(~reduce(or_, failure_conditions.values())).alias("n_clean"),
    )
    return create_upsert_table(counts_df, folder, ["export_date"])


@job
def stream_daily_oee(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each machine's daily OEE as runs arrive, including late-arriving runs."""
    plant = Plant(spark, source)
    return replay_and_read(
        daily_oee, plant, warehouse, production_runs=plant.run_exports
    )


@job
def stream_corrected_pareto(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a live weekly ranking of stop reasons in which corrections replace originals."""
    plant = Plant(spark, source)
    return replay_and_read(
        weekly_pareto, plant, warehouse, downtime_events=plant.stop_exports
    )


@job
def stream_quality_monitor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor the live stop feed for null ids, unknown keys and invalid durations, per day."""
    plant = Plant(spark, source)
    return replay_and_read(
        feed_quality, plant, warehouse, downtime_events=plant.stop_exports
    )
