"""Streaming sources and sinks: the file-based feed and the live tables updated from it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millgauge.session import is_local, clone_session
from millgauge.sources.batch_table import BatchTable
from millgauge.sources.folders import make_folder, scratch_scope
from millgauge.sources.schemas import (
    RUN_EXPORT_COLUMNS,
    STOP_EXPORT_COLUMNS,
    Columns,
    to_ddl,
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _get_stream_session(spark: SparkSession) -> SparkSession:
    """Return a session whose shuffle partitions are capped at the core count in local mode.

    Spark cannot coalesce small state store partitions, and writes files for each in every batch.
    """
    cores = spark.sparkContext.defaultParallelism
    if not is_local(spark) or int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) <= cores:
        return spark
    return clone_session(spark, {_SHUFFLE_PARTITIONS_KEY: cores})


@dataclass(frozen=True)
class Feed:
    """Streaming source for the Parquet exports that arrive under ``folder/TABLE.parquet``.

    ``max_batch_bytes`` limits the micro-batch size. A backlog is then processed oldest file first.
    """

    spark: SparkSession
    folder: str
    max_batch_bytes: int | None = None

    def location(self, table: str) -> str:
        """Return the input directory for ``table``."""
        return f"{self.folder}/{table}.parquet"

    @property
    def runs(self) -> DataFrame:
        """The stream of exported run rows."""
        return self._watch("production_runs", RUN_EXPORT_COLUMNS)

    @property
    def stops(self) -> DataFrame:
        """The stream of exported stop rows."""
        return self._watch("downtime_events", STOP_EXPORT_COLUMNS)

    def _watch(self, table: str, columns: Columns) -> DataFrame:
        make_folder(self.spark, self.location(table))
        reader = _get_stream_session(self.spark).readStream.schema(to_ddl(columns))
        reader = reader.option("recursiveFileLookup", True)
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(self.location(table))


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a stream, whose new or updated rows are written by ``apply``.

    The stream can be stopped at any time. On restart, ``apply`` may receive the last micro-batch
    again with the same batch ID. The table and checkpoint share ``folder`` and are only valid
    together. ``reads_history`` means a few late rows can make ``apply`` scan much of the table.
    """

    read: Callable[[], DataFrame]
    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, int], None]
    reads_history: bool = False

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the streaming query, triggering a micro-batch every ``interval``."""
        return self._started(processingTime=interval)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self._started(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _started(self, **trigger: str | bool) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                self.apply(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )


def create_upsert_table(
    agg_df: DataFrame, folder: str, key: Sequence[str]
) -> LiveTable:
    """Create a live table that upserts the updated rows of a streaming aggregate by ``key``."""
    table = BatchTable(agg_df.sparkSession, f"{folder}/table", dict(agg_df.dtypes), key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already committed, but it must be consumed for the state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_id, batch_df)

    return LiveTable(table.read, agg_df, folder, upsert_batch)
