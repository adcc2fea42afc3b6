"""A log-structured Parquet table written in atomic, numbered batches.

Incremental and streaming jobs need three guarantees from a table: update cost scales with the size
of the change rather than the table, writes are atomic, and writes are idempotent. Each batch is
stored in its own directory, ``changes/batch=N``, and becomes visible once Spark writes its success
marker. Files are sorted so that key lookups can skip unrelated Parquet pages. Committed data is
never modified or deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.operators.joins import (
    lookup,
    semi_join,
    salted_lookup,
    materialize_distinct_keys,
)
from millgauge.operators.ranges import build_pushdown_filter
from millgauge.operators.rows import union_by_name
from millgauge.session import run_concurrently
from millgauge.sources.folders import (
    SUCCESS_MARKER,
    escape_glob,
    exists,
    create_overwrite_writer,
)
from millgauge.sources.literals import create_literal_df
from millgauge.sources.schemas import Columns, to_ddl

# Maximum rows per Parquet page, the smallest unit that can be read from a file.
PAGE_ROWS = 2_000


@dataclass(frozen=True)
class BatchTable:
    """A table whose batches are upserted by ``key``, or appended if there is no key.

    A batch replaces all earlier rows for the keys it contains. Rows with a null key are never
    replaced. Set ``has_crowded_keys`` if keys may be heavily skewed. Files are sorted by the
    ``order`` column, which defaults to the first key column, if any.

    Compaction is tiered: every ``compact_every`` batches are merged into one segment (directory),
    the same number of those into a larger one, and so on. Read and write amplification therefore
    grow only logarithmically with the number of batches. Cleanup of superseded segments can be left
    to the storage system's retention policy. Only one writer at a time is supported.
    """

    spark: SparkSession
    location: str
    columns: Columns
    key: Sequence[str] = ()
    order: str | None = None
    has_crowded_keys: bool = False
    compact_every: int = 10

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, or None if there is none."""
        return max((batch_id for _, batch_id in self._cover()), default=None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return batch_id < self._next_batch()

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed.

        Skipped ids are written as empty batches.
        """
        for current_id in range(self._next_batch(), batch_id + 1):
            self._write(1, current_id, df if current_id == batch_id else df.limit(0))
            size = 1
            while (current_id + 1) % (size * self.compact_every) == 0:
                size *= self.compact_every
            if size > 1:
                merged = self._current(
                    [seg for seg in self._cover() if seg[1] > current_id - size]
                )
                repartitioned = merged.repartitionByRange(
                    self._order, F.hash(*self.columns)
                )
                self._write(size, current_id, repartitioned)

    def append(self, df: DataFrame) -> None:
        """Commit ``df`` as the next batch."""
        self.commit(self._next_batch(), df)

    def near(self, df: DataFrame) -> Column:
        """Build a pushdown filter that keeps ``df``'s ``order`` values and prunes most others."""
        return (
            build_pushdown_filter(self._order, df)
            if self.has_batch(0)
            else F.lit(False)
        )

    def read(
        self, keys_of: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current snapshot of the table.

        ``keys_of`` restricts the result with a semi join. It must have some or all of the key
        columns, or the ``order`` column if the table has no key. ``where`` filters the scan and
        defaults to the :meth:`near` filter for ``keys_of``. If it matches a row, it must also match
        that row's replacement.
        """
        return self._current(self._cover(), keys_of, where)

    def log(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the change log. Cheaper than :meth:`read`, but may include superseded rows."""
        return self._scan(self._cover(), keys_of, None).selectExpr(*self.columns)

    def candidates(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return a superset of the :meth:`log` rows that match ``df`` on ``join_keys``.

        Matching is null-safe, and ``join_keys`` must include the ``order`` column. Input rows that
        sort after all stored rows cannot match. The rest are usually few enough for Spark to
        broadcast their hashes and filter the stored rows without a shuffle.
        """
        pruned = self._scan(self._cover(), None, self.near(df)).selectExpr(
            *self.columns
        )
        if not self.has_batch(0):
            return pruned
        sort_key = F.col(self._order)
        late = df.filter(
            sort_key.isNull() | (sort_key <= pruned.agg(F.max(sort_key)).first()[0])
        )
        hashes = materialize_distinct_keys(
            late.select(F.hash(*join_keys).alias("_hash")), "_hash"
        )
        hashed = pruned.withColumn("_hash", F.hash(*join_keys))
        return lookup(hashed, hashes, "_hash", "left_semi").drop("_hash")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single committed batch."""
        return self._current([(1, batch_id)])

    @property
    def _order(self) -> str:
        return self.order or [*self.key, *self.columns][0]

    def _folder(self, size: int) -> str:
        return f"{self.location}/{'changes' if size == 1 else f'merged-{size}'}"

    def _next_batch(self) -> int:
        return sum(size for size, _ in self._cover())

    def _cover(self) -> list[tuple[int, int]]:
        """Return the fewest committed segments covering all batches, as (batch count, last id)."""
        max_size, fanout = 1, self.compact_every
        while any(
            exists(self.spark, self._folder(max_size * fanout**n)) for n in (1, 2)
        ):
            max_size *= fanout
        segments, n_covered, size = [], 0, max_size
        while size:
            last_id = n_covered + size - 1
            marker = f"{self._folder(size)}/batch={last_id}/{SUCCESS_MARKER}"
            if n_covered % size == 0 and exists(self.spark, marker):
                segments.append((size, last_id))
                n_covered, size = last_id + 1, max_size
            else:
                size //= fanout
        return segments

    def _current(
        self,
        segments: Sequence[tuple[int, int]],
        keys_of: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        df = self._scan(segments, keys_of, where)
        if self.key and len(segments) > 1:
            # Skip aggregating the oldest segment: it replaces nothing and usually holds most rows.
            updates = df.filter(F.col("batch") > segments[0][1])
            latest_batches = updates.groupBy(*self.key).agg(
                F.max("batch").alias("newest")
            )
            join = salted_lookup if self.has_crowded_keys else lookup
            df = join(df, latest_batches, self.key).filter(
                "newest IS NULL OR batch = newest"
            )
        return df.selectExpr(*self.columns)

    def _scan(
        self,
        segments: Sequence[tuple[int, int]],
        keys_of: DataFrame | None,
        where: Column | None,
    ) -> DataFrame:
        columns = {**self.columns, "batch": "bigint"}
        if not segments:
            return create_literal_df(self.spark, columns).limit(0)
        df = union_by_name(
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", self._folder(size))
            .parquet(
                *(
                    f"{escape_glob(self._folder(size))}/batch={last_id}"
                    for _, last_id in tier
                )
            )
            for size, tier in groupby(segments, key=lambda seg: seg[0])
        )
        if keys_of is None:
            return df if where is None else df.filter(where)
        join_keys = [name for name in self.key if name in keys_of.columns] or [
            self._order
        ]
        pruned = df.filter(self.near(keys_of) if where is None else where)
        return semi_join(pruned, keys_of, join_keys)

    def _write(self, size: int, batch_id: int, df: DataFrame) -> None:
        df = df.selectExpr(*self.columns)
        if self.order or self.key:
            df = df.sortWithinPartitions(self._order)
        writer = create_overwrite_writer(df).option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.parquet(f"{self._folder(size)}/batch={batch_id}")


def commit_concurrently(batch_id: int, *changes: tuple[BatchTable, DataFrame]) -> None:
    """Commit one batch id to several tables concurrently. No write may read another's table."""
    commits = [partial(table.commit, batch_id, df) for table, df in changes]
    run_concurrently(changes[0][0].spark, commits)
