"""Library-specific Spark settings. They tune execution strategies and never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession

MIB = 1024 * 1024


class Setting(NamedTuple):
    """An integer setting read from the Spark configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Groups with more rows than this are split into slices before a window function is applied.
SLICE_ROWS = Setting("spark.millgauge.sliceRows", 100_000)

# CSV files up to this size are read by a single task; larger ones are read in parallel blocks.
WHOLE_FILE_BYTES = Setting("spark.millgauge.wholeFileBytes", 32 * MIB)

# Stream-static joins broadcast master tables up to this size; larger ones use a salted join.
STREAM_BROADCAST_BYTES = Setting("spark.millgauge.streamBroadcastBytes", 32 * MIB)
STREAM_SALT_BUCKETS = Setting("spark.millgauge.streamSalts", 16)

# Archives are replayed in batches of roughly this many rows per cluster core.
REPLAY_ROWS_PER_CORE = Setting("spark.millgauge.replayRowsPerCore", 1_000_000)

# Linear systems with up to this many coefficients are solved in memory; larger ones in blocks.
LOCAL_SOLVE_ENTRIES = Setting("spark.millgauge.localSolveEntries", 1_000_000)
