"""Replay archived data through a streaming job in its original arrival order.

This backfills a new live table before it starts consuming the live export. Every row is delivered
unchanged, in replay batches (instalments) that limit the micro-batch size. The job resumes from its
checkpoint for each batch, and an interrupted replay can safely be rerun.

This would take quadratic time for a job that scans its history in every micro-batch. For such jobs,
the total number of batches delivered doubles with each run, so the scans add up to at most twice
the archive size.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import clamp
from millgauge.functions.calendar import time_slot
from millgauge.operators.rows import union_by_name
from millgauge.session import default_setting, run_concurrently
from millgauge.settings import MIB, REPLAY_ROWS_PER_CORE
from millgauge.sources.folders import (
    escape_glob,
    exists,
    make_folder,
    glob_paths,
    move,
    create_overwrite_writer,
)
from millgauge.sources.plant import Plant
from millgauge.sources.warehouse import LIVE, Warehouse
from millgauge.streaming.live import Feed, LiveTable

MIN_INSTALMENTS, MAX_INSTALMENTS = 3, 4_096
MIN_FILE_ROWS = 20_000

# During staging, each task keeps up to this many files open and buffers one row group per file.
MAX_OPEN_FILES, ROW_GROUP_BYTES = 64, 4 * MIB

LiveTableFactory = Callable[[Feed, Plant, str], LiveTable]


class Instalments(NamedTuple):
    """Each row's zero-based batch ``number``, the batch count, and the largest batch size."""

    number: Column
    n_instalments: int
    most_rows: int


def split_into_batches(df: DataFrame, sort_key: Column) -> Instalments:
    """Range-partition ``df`` into replay batches of roughly equal size.

    Batches are ordered by ``sort_key``, a coarse-grained integer such as the hour of arrival.
    """
    spark = df.sparkSession
    target_batch_rows = (
        REPLAY_ROWS_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism
    )
    counts = df.groupBy(sort_key.alias("position")).count()
    window = Window.orderBy("position")

    def collect_batch_stats(batch_id: Column) -> list[Row]:
        grouped = counts.withColumn("part", batch_id).groupBy("part")
        return grouped.agg(
            F.max("position").alias("end"), F.sum("count").alias("n_rows")
        ).collect()

    total_rows = F.sum("count").over(Window.partitionBy())
    preceding_rows = F.sum("count").over(window) - F.col("count")
    target_batches = clamp(
        F.ceil(total_rows / target_batch_rows), MIN_INSTALMENTS, MAX_INSTALMENTS
    )
    batch_stats = collect_batch_stats(
        F.floor(preceding_rows / total_rows * target_batches)
    )
    if len(batch_stats) < MIN_INSTALMENTS:
        # A skewed key spans a batch boundary, so equal-sized batches are not possible.
        batch_stats = collect_batch_stats(F.ntile(MIN_INSTALMENTS).over(window))
    upper_bounds = sorted(batch.end for batch in batch_stats)[:-1]

    def build_binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        left = build_binary_search(low, mid)
        right = build_binary_search(mid + 1, high)
        return F.when(sort_key <= upper_bounds[mid], left).otherwise(right)

    max_rows = max((batch.n_rows for batch in batch_stats), default=0)
    return Instalments(
        build_binary_search(0, len(upper_bounds)), len(upper_bounds) + 1, max_rows
    )


def _stage_archives(
    spark: SparkSession, archives: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the archives to ``folder/TABLE/instalment=N``, using the same time boundaries."""
    timestamps = union_by_name(df.select("exported_at") for df in archives.values())
    batches = split_into_batches(timestamps, time_slot("exported_at", hours=1))
    # Aim for one file per core so that each micro-batch uses the whole cluster.
    rows_per_file = max(
        batches.most_rows // spark.sparkContext.defaultParallelism, MIN_FILE_ROWS
    )

    def write_table(table: str) -> None:
        writer = create_overwrite_writer(
            archives[table].withColumn("instalment", batches.number)
        )
        writer = writer.partitionBy("instalment").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{folder}/{table}"
        )

    # Without concurrent writers, each task would first sort all its rows by the partition column.
    with default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        run_concurrently(spark, [partial(write_table, table) for table in archives])


def replay(
    archives: Mapping[str, DataFrame], feed: Feed, live_table: LiveTable
) -> None:
    """Backfill ``live_table`` by delivering ``archives``, keyed by table name, to ``feed``."""
    spark = feed.spark
    staging_dir = f"{feed.folder}/staged"
    if not exists(spark, f"{staging_dir}/complete"):
        _stage_archives(spark, archives, staging_dir)
        make_folder(spark, f"{staging_dir}/complete")

    pending_moves = defaultdict(list)
    for path in glob_paths(spark, f"{escape_glob(staging_dir)}/*/instalment=*"):
        table, partition = path.split("/")[-2:]
        batch_id = int(partition.removeprefix("instalment="))
        pending_moves[batch_id].append(
            (path, f"{feed.location(table)}/archive-{batch_id}")
        )
    batch_ids = sorted(pending_moves) or [0]
    for batch_id in batch_ids:
        for source_path, target_path in pending_moves[batch_id]:
            move(spark, source_path, target_path)
        is_power_of_two = (batch_id + 1).bit_count() == 1
        if is_power_of_two or batch_id == batch_ids[-1] or not live_table.reads_history:
            live_table.catch_up()


def replay_and_read(
    factory: LiveTableFactory,
    plant: Plant,
    warehouse: Warehouse | None,
    **archives: DataFrame,
) -> DataFrame:
    """Replay ``archives`` through the live table built by ``factory`` and return its rows.

    The table is stored in the warehouse under ``live/NAME``, and its feed under ``live/NAME/feed``.
    """
    folder = (warehouse or Warehouse.scratch(plant.spark)).folder(
        LIVE, factory.__name__
    )
    feed = Feed(plant.spark, f"{folder}/feed")
    live_table = factory(feed, plant, folder)
    replay(archives, feed, live_table)
    return live_table.read()
