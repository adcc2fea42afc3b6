"""Helpers for running NumPy code on size-bounded slices of Spark's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millgauge.llm.ragged import run_offsets

# Vectorized code uses tens of times its input size in memory; at this size that fits in CPU cache.
SLICE_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table from columns, given a Spark DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_batches(
        [_to_record_batch(columns, arrow_schema)]
    )


def _split_at_boundaries(
    batch: pa.Array | pa.RecordBatch, boundaries: np.ndarray, max_bytes: int
) -> Iterator:
    """Split ``batch`` at ``boundaries`` until each slice fits ``max_bytes`` or cannot be split."""
    batch_slice = batch[boundaries[0] : boundaries[-1]]
    if len(boundaries) <= 2 or batch_slice.nbytes <= max_bytes:
        yield batch_slice
    else:
        middle = len(boundaries) // 2
        yield from _split_at_boundaries(batch, boundaries[: middle + 1], max_bytes)
        yield from _split_at_boundaries(batch, boundaries[middle:], max_bytes)


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield ``batches`` in slices of at most ``max_bytes``. An oversized row gets its own slice."""
    for batch in batches:
        yield from _split_at_boundaries(batch, np.arange(len(batch) + 1), max_bytes)


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col``."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @F.arrow_udf(struct_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in slice_batches(batches, slice_bytes):
            yield _to_record_batch(func(batch_slice), arrow_schema).to_struct_array()

    # Spark would inline a deterministic UDF into any filter on its result, evaluating it twice.
    struct_col = struct_type.names[0]
    struct_df = df.withColumn(
        struct_col, compute_columns.asNondeterministic()(input_col)
    )
    return struct_df.withColumns(
        {name: F.col(struct_col)[name] for name in struct_type.names}
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return a DataFrame with the given ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, slice_bytes):
            yield _to_record_batch(func(batch_slice), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of runs of rows with equal ``keys``, using null-safe equality."""
    codes = (
        batch[key].dictionary_encode(null_encoding="encode").indices for key in keys
    )
    return run_offsets(*(code.to_numpy() for code in codes))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_slices`, but slices contain complete groups, each sorted by ``order_by``.

    ``func`` also receives the group offsets. Unlike with ``applyInArrow``, it processes many small
    groups per call. The caller must first split any group that is too large for a single task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            boundaries = group_offsets(batch, keys)[:-1]
            if len(boundaries) > 1:
                yield from _split_at_boundaries(batch, boundaries, SLICE_BYTES)
            pending = [batch[boundaries[-1] :]]
        yield from pending

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches):
            yield _to_record_batch(
                func(batch, group_offsets(batch, keys)), arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build lists of ``(start, end)`` spans, where list ``i`` begins at span ``offsets[i]``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
