"""Live tables for the maintenance crew: downtime alerts, breakdown episodes and services due."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.calendar import MICROS_PER_HOUR, time_slot
from millgauge.functions.categories import is_unplanned
from millgauge.jobs import job
from millgauge.operators.rows import drop_null_rows, union_by_name
from millgauge.operators.stops import (
    filter_breakdowns,
    categorized_stops,
    get_service_dates,
)
from millgauge.sources.batch_table import BatchTable
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import Warehouse
from millgauge.streaming.live import Feed, LiveTable
from millgauge.streaming.replay import replay_and_read

ALERT_MIN = 240
ALERT_WINDOW_HOURS = 24
ALERT_STEP_HOURS = 6
EPISODE_GAP_HOURS = 12
SERVICE_INTERVAL_MIN = 20_000

_WINDOW_COLUMNS = {
    "first_slot": "bigint",
    "machine_id": "string",
    "n_stops": "bigint",
    "unplanned_min": "bigint",
}
_EPISODE_COLUMNS = {
    "machine_id": "string",
    "first_reported_at": "timestamp",
    "last_reported_at": "timestamp",
    "n_breakdowns": "bigint",
    "downtime_min": "bigint",
}
_SERVICE_COLUMNS = {
    "machine_id": "string",
    "last_service_date": "date",
    "run_min_since": "bigint",
    "is_due": "boolean",
    "days_since": "array<struct<production_date date, run_time_min bigint>>",
}


def downtime_alerts(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Build a live table of unplanned downtime alerts, per machine and 24-hour sliding window.

    Each micro-batch is added to the stored window totals, and an alert appears as soon as a total
    reaches the threshold. There is no watermark, so late-arriving stops are always counted.
    """
    key = ["first_slot", "machine_id"]
    n_slots = ALERT_WINDOW_HOURS // ALERT_STEP_HOURS
    table = BatchTable(feed.spark, f"{folder}/table", _WINDOW_COLUMNS, key)
    sums = [F.sum(name).alias(name) for name in ("n_stops", "unplanned_min")]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = time_slot("exported_at", ALERT_STEP_HOURS)
        windowed = batch_df.withColumn(
            "first_slot", F.explode(F.sequence(slot - n_slots + 1, slot))
        )
        increments = windowed.selectExpr(
            *key, "1L AS n_stops", "duration_min AS unplanned_min"
        )
        deltas = materialize(increments.groupBy(*key).agg(*sums))
        table.commit(
            batch_id,
            union_by_name([table.read(keys_of=deltas), deltas])
            .groupBy(*key)
            .agg(*sums),
        )

    def read_alerts() -> DataFrame:
        def get_window_bound(slot_offset: int) -> Column:
            hours = (F.col("first_slot") + slot_offset) * ALERT_STEP_HOURS
            return F.timestamp_micros(hours * MICROS_PER_HOUR)

        bounds = (
            get_window_bound(0).alias("window_start"),
            get_window_bound(n_slots).alias("window_end"),
        )
        alerts = table.read().filter(F.col("unplanned_min") >= ALERT_MIN)
        return alerts.select("machine_id", *bounds, "n_stops", "unplanned_min")

    stops = drop_null_rows(feed.stops, "machine_id").filter(F.col("duration_min") > 0)
    unplanned = categorized_stops(stops, plant.reasons).filter(is_unplanned())
    events = unplanned.select("machine_id", "exported_at", "duration_min")
    return LiveTable(read_alerts, events, folder, upsert_batch)


def _compute_episode_updates(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new and extended episodes, plus zero-count tombstones for those they supersede."""
    # Events in the same time slot always belong to the same episode. Pre-aggregating them leaves at
    # most two rows per machine per day.
    slot_totals = batch_df.groupBy(
        "machine_id", time_slot("exported_at", EPISODE_GAP_HOURS)
    ).agg(
        F.min("exported_at").alias("first_reported_at"),
        F.max("exported_at").alias("last_reported_at"),
        F.count("*").alias("n_breakdowns"),
        F.sum("duration_min").alias("downtime_min"),
    )
    existing = stored_df.withColumn("stored_as", F.col("first_reported_at"))
    intervals = union_by_name([existing, slot_totals.select(*_EPISODE_COLUMNS)])

    window = Window.partitionBy("machine_id").orderBy("first_reported_at")
    prev_end = F.max("last_reported_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_reported_at") - F.unix_micros(prev_end)
    episode_id = F.count_if(F.col("pause") > EPISODE_GAP_HOURS * MICROS_PER_HOUR).over(
        window
    )
    merged = (
        intervals.withColumn("pause", gap_micros)
        .withColumn("episode", episode_id)
        .groupBy("machine_id", "episode")
        .agg(
            F.min("first_reported_at").alias("start"),
            F.max("last_reported_at").alias("last_reported_at"),
            F.sum("n_breakdowns").alias("n_breakdowns"),
            F.sum("downtime_min").alias("downtime_min"),
            F.collect_list("stored_as").alias("stored_as"),
            F.bool_or(F.isnull("stored_as")).alias("has_news"),
        )
    )
    keys = F.explode(F.array_union("stored_as", F.array("start")))
    count = F.when(
        F.col("first_reported_at") == F.col("start"), F.col("n_breakdowns")
    ).otherwise(0)
    updates = merged.filter("has_news").withColumn("first_reported_at", keys)
    return updates.withColumn("n_breakdowns", count)


def breakdown_episodes(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Build a live table that sessionizes each machine's breakdowns into episodes by report time.

    Spark's session windows emit an episode only after it has ended, which is too late for the crew.
    Instead, each micro-batch is merged into the stored episodes, so open episodes are visible and
    arrival order does not matter. Episodes that ended well before the batch are not read.
    """
    key = ["machine_id", "first_reported_at"]
    columns = _EPISODE_COLUMNS | {"last_slot": "bigint"}
    table = BatchTable(feed.spark, f"{folder}/table", columns, key, order="last_slot")
    is_not_tombstone = F.col("n_breakdowns") > 0

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_slot = batch_df.agg(
            F.min(time_slot("exported_at", EPISODE_GAP_HOURS)) - 1
        ).first()[0]
        stored_df = table.read(keys_of=batch_df, where=F.col("last_slot") >= min_slot)
        updates = _compute_episode_updates(batch_df, stored_df.filter(is_not_tombstone))
        last_slot = time_slot("last_reported_at", EPISODE_GAP_HOURS)
        table.commit(batch_id, updates.withColumn("last_slot", last_slot))

    def read_episodes() -> DataFrame:
        return table.read().filter(is_not_tombstone).select(*_EPISODE_COLUMNS)

    events = filter_breakdowns(feed.stops, plant.reasons)
    events = events.select("machine_id", "exported_at", "duration_min")
    return LiveTable(read_episodes, events, folder, upsert_batch)


def _update_service_counters(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return updated counters for the machines with run time or service rows in ``batch_df``."""
    existing = stored_df.select(
        "machine_id", "last_service_date", F.inline_outer("days_since")
    )
    latest_service = F.max("last_service_date").alias("last_service_date")
    daily_run_time = F.struct("production_date", "run_time_min")
    machines = (
        union_by_name([existing, batch_df])
        .groupBy("machine_id", "production_date")
        .agg(latest_service, total("run_time_min").alias("run_time_min"))
        .groupBy("machine_id")
        .agg(latest_service, F.collect_list(daily_run_time).alias("days"))
    )

    def is_after_service(day: Column) -> Column:
        service_date = F.col("last_service_date")
        return service_date.isNull() | (day["production_date"] > service_date)

    zero = F.lit(0).cast("bigint")
    run_minutes = F.aggregate(
        "days_since", zero, lambda acc, day: acc + day["run_time_min"]
    )
    return (
        machines.withColumn("days_since", F.filter("days", is_after_service))
        .withColumn("run_min_since", run_minutes)
        .withColumn("is_due", F.col("run_min_since") >= SERVICE_INTERVAL_MIN)
    )


def services_due(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Build a live table of each machine's last service, run time since, and service-due flag.

    A service event may arrive after the runs that followed it, so run time is stored per production
    date. A date is evicted once a service on or after it has been received.
    """
    table = BatchTable(
        feed.spark, f"{folder}/table", _SERVICE_COLUMNS, key=["machine_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            batch_id, _update_service_counters(batch_df, table.read(keys_of=batch_df))
        )

    daily_key = ("machine_id", "production_date")
    run_times = drop_null_rows(feed.runs, *daily_key).select(*daily_key, "run_time_min")
    services = get_service_dates(feed.stops).withColumnRenamed(
        "production_date", "last_service_date"
    )
    events = union_by_name([run_times, services])
    return LiveTable(
        lambda: table.read().drop("days_since"), events, folder, upsert_batch
    )


@job
def stream_downtime_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Alert when a machine reports four hours of unplanned downtime in a 24-hour sliding window."""
    plant = Plant(spark, source)
    return replay_and_read(
        downtime_alerts, plant, warehouse, downtime_events=plant.stop_exports
    )


@job
def stream_breakdown_episodes(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group a machine's closely spaced breakdowns into episodes to detect failed repairs."""
    plant = Plant(spark, source)
    return replay_and_read(
        breakdown_episodes, plant, warehouse, downtime_events=plant.stop_exports
    )


@job
def stream_service_due(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count each machine's running minutes since its last service, and flag those that are due."""
    plant = Plant(spark, source)
    archives = {
        "production_runs": plant.run_exports,
        "downtime_events": plant.stop_exports,
    }
    return replay_and_read(services_due, plant, warehouse, **archives)
