"""Streaming ingestion of stops: file loading, deduplication and joining to runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.calendar import MICROS_PER_HOUR, time_slot
from millgauge.jobs import job
from millgauge.operators.joins import salted_inner_join
from millgauge.operators.ranges import build_pushdown_filter
from millgauge.operators.rows import drop_null_rows, union_by_name, find_new_rows
from millgauge.sources.batch_table import BatchTable, commit_concurrently
from millgauge.sources.csv_records import accepted, parse_records
from millgauge.sources.folders import make_folder
from millgauge.sources.landing import Delivery, land_files, create_listing_session
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import STOP_COLUMNS, STOP_EXPORT_COLUMNS
from millgauge.sources.warehouse import LIVE, Warehouse
from millgauge.streaming.live import Feed, LiveTable
from millgauge.streaming.replay import split_into_batches, replay_and_read

MAX_FILES_PER_BATCH = 10_000
MATCH_HOURS = 24

_SLOT_HOURS = 2 * MATCH_HOURS
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_RECORD_COLUMNS = {
    "folder": "string",
    **STOP_COLUMNS,
    "record_no": "bigint",
    "cause": "string",
    "column_name": "string",
    "text": "string",
}
_PAIR_COLUMNS = {
    "event_id": "string",
    "run_id": "string",
    "reason_id": "string",
    "duration_min": "bigint",
    "product_id": "string",
    "operator_id": "string",
    "shift_id": "string",
    "stop_exported_at": "timestamp",
    "run_exported_at": "timestamp",
}


def delivered_stops(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """The accepted records of every ``SITE/downtime_events.csv`` that arrives in the feed.

    The stream only tells which files are new. They are then read just as in a batch load, so a
    large one is split among many tasks. Each is parsed and written once: the stored table also
    holds the rejected records, with their ``cause`` and ``text``.
    """
    spark, landing = feed.spark, feed.folder
    records_table = BatchTable(spark, f"{folder}/table", _RECORD_COLUMNS)

    def process_batch(new_files_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in new_files_df.collect()]:
            delivery = Delivery(spark, landing, paths)
            parsed_df = parse_records(delivery.records("downtime_events"), STOP_COLUMNS)
            derived_cols = {
                "folder": delivery.site_folder(),
                "text": F.expr("nvl2(cause, text, NULL)"),
            }
            records_table.commit(batch_id, parsed_df.withColumns(derived_cols))

    def read_accepted_stops() -> DataFrame:
        return accepted(records_table.read()).select("folder", *STOP_COLUMNS)

    make_folder(spark, landing)
    stream_reader = (
        create_listing_session(spark)
        .readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="downtime_events.csv",
            maxFilesPerTrigger=MAX_FILES_PER_BATCH,
            # By default, Spark skips files that are over a week older than the newest one it has seen.
            maxFileAge="36500d",
        )
    )
    return LiveTable(
        read_accepted_stops,
        stream_reader.load(landing).select("path"),
        folder,
        process_batch,
    )


def distinct_stops(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Deduplicate stops. Rows with a null id are quarantined in ``folder/unidentified``.

    A duplicate may arrive arbitrarily late, so ``dropDuplicates`` would have to keep every stop in
    state. Rows are checked against the stored table instead. A duplicate has the same date as its
    original and the table is sorted by date, so a micro-batch reads only the parts covering its own
    dates. Within those, it compares only rows whose hash matches an incoming row.
    """
    stops_table = BatchTable(
        feed.spark, f"{folder}/table", STOP_COLUMNS, order="production_date"
    )
    quarantine_table = BatchTable(
        feed.spark, f"{folder}/unidentified", STOP_EXPORT_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stops_with_id_df = drop_null_rows(batch_df, "event_id")
        new_stops_df = find_new_rows(
            stops_with_id_df,
            stops_table.candidates(stops_with_id_df, list(STOP_COLUMNS)),
        )
        commit_concurrently(
            batch_id,
            (stops_table, new_stops_df),
            (quarantine_table, batch_df.filter("event_id IS NULL")),
        )

    return LiveTable(
        stops_table.read, feed.stops, folder, process_batch, reads_history=True
    )


def _join_stops_to_runs(
    stop_source_df: DataFrame, run_source_df: DataFrame
) -> DataFrame:
    """Join the stops in ``stop_source_df`` to the matching runs in ``run_source_df``.

    The time slot is part of the join key, so a run id reused over months is not joined across that
    whole period. Salting spreads the stops of a skewed run id across tasks.
    """
    stops_df = stop_source_df.filter("NOT is_run").selectExpr(
        "run_id",
        "slot",
        "event_id",
        "reason_id",
        "duration_min",
        "exported_at AS stop_exported_at",
    )
    runs_df = _explode_time_slots(run_source_df.filter("is_run")).selectExpr(
        "run_id",
        "slot",
        "product_id",
        "operator_id",
        "shift_id",
        "exported_at AS run_exported_at",
    )
    gap_micros = F.abs(
        F.unix_micros("stop_exported_at") - F.unix_micros("run_exported_at")
    )
    joined_df = salted_inner_join(stops_df, runs_df, ["run_id", "slot"])
    return joined_df.filter(gap_micros <= MATCH_HOURS * MICROS_PER_HOUR)


def _explode_time_slots(df: DataFrame) -> DataFrame:
    """Emit each row once per ``slot`` that its match window overlaps (always exactly two)."""
    window_start = F.timestamp_micros(
        F.unix_micros("exported_at") - MATCH_HOURS * MICROS_PER_HOUR
    )
    first_slot = time_slot(window_start, _SLOT_HOURS)
    return df.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))


def matched_stops(feed: Feed, plant: Plant, folder: str) -> LiveTable:
    """Join each stop row to every row of its run that was exported within a day of it.

    A stream-stream join would drop late rows and send all rows of a skewed run id to one task.
    Instead, all rows are stored by time slot. Each micro-batch reads only the slots in its match
    window and uses a regular batch join, so the feeds may arrive in any order.
    """
    stops_df = feed.stops.select(
        "run_id", "exported_at", "event_id", "reason_id", "duration_min"
    )
    runs_df = feed.runs.select(
        "run_id", "exported_at", "product_id", "operator_id", "shift_id"
    )
    tagged_dfs = [
        stops_df.withColumn("is_run", F.lit(False)),
        runs_df.withColumn("is_run", F.lit(True)),
    ]
    slot = time_slot("exported_at", _SLOT_HOURS)
    combined_df = drop_null_rows(union_by_name(tagged_dfs), "run_id").withColumn(
        "slot", slot
    )
    history_table = BatchTable(
        feed.spark, f"{folder}/seen", dict(combined_df.dtypes), order="slot"
    )
    matches_table = BatchTable(feed.spark, f"{folder}/table", _PAIR_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = history_table.read(
            where=history_table.near(_explode_time_slots(batch_df))
        )
        match_dfs = [
            _join_stops_to_runs(batch_df, union_by_name([history_df, batch_df]))
        ]
        if batch_id:
            overlaps_history = build_pushdown_filter(
                "slot", _explode_time_slots(history_df)
            )
            match_dfs.append(
                _join_stops_to_runs(history_df, batch_df.filter(overlaps_history))
            )
        matches_table.commit(batch_id, union_by_name(match_dfs))
        history_table.commit(batch_id, batch_df)

    return LiveTable(matches_table.read, combined_df, folder, process_batch)


@job
def stream_file_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    turn: str = "0",
) -> DataFrame:
    """Load stop files continuously as sites deliver them, each exactly once.

    ``turn`` is a SQL expression giving a low-cardinality integer per file that sets delivery order.
    By default, all files are delivered at once.
    """
    folder = (warehouse or Warehouse.scratch(spark)).folder(LIVE, "delivered_stops")
    plant = Plant(spark, source)
    feed = Feed(spark, f"{folder}/feed")
    files_df = plant.export_files
    live_table = delivered_stops(feed, plant, folder)
    batch_col, n_batches, _ = split_into_batches(files_df, F.expr(turn))
    for batch_index in range(n_batches):
        land_files(files_df.filter(batch_col == batch_index), feed.folder)
        live_table.catch_up()
    return live_table.read()


@job
def stream_stop_dedup(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream stops from the live export into a stored table, dropping re-sent duplicates.

    A correction differs from its original, so both are kept.
    """
    plant = Plant(spark, source)
    return replay_and_read(
        distinct_stops, plant, warehouse, downtime_events=plant.stop_exports
    )


@job
def stream_stop_run_match(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich each live stop with product, operator and shift once its run arrives."""
    plant = Plant(spark, source)
    exports = {
        "production_runs": plant.run_exports,
        "downtime_events": plant.stop_exports,
    }
    return replay_and_read(matched_stops, plant, warehouse, **exports)
