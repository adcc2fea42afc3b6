"""Find corpus chunks that may occur in another document and assign their shuffle keys.

The *anchor* of a window is its minimizer: the minimum hash over its shorter sub-windows. Equal
windows have equal anchors, and adjacent windows usually share one. An aggregation across all shards
finds the anchors that occur in two or more documents; all other windows are unique and need not be
shuffled. A shared anchor's *route* is a shuffle key identifying the corpus page where it first
occurs. The anchors of a duplicated passage therefore share a route, and the passage is shuffled as
a single chunk to the same partition as its duplicates.

Each shard emits an anchor once, however many documents contain it. Anchors are truncated to 32 bits
within their bucket. A hash collision only causes a chunk to be shuffled unnecessarily. Each shard
and bucket exchange a *pack* of fixed-width records. A large corpus produces many tiny packs, so
they are stored as slices of a single buffer and never processed individually.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import Columns, make_table_builder
from millgauge.llm.hashing import mix, rolling_hashes
from millgauge.llm.ragged import Ragged, find_sorted, run_offsets

CHUNK_SCHEMA = (
    "route bigint, doc_id bigint, version bigint, start bigint, content binary"
)

# Longer anchors produce fewer false matches, but there are more of them.
_ANCHOR_FRACTION = 0.64
_PAGE_BYTES = 4096
_MAX_CHUNK_WINDOWS = 1 << 16

# An occurrence's page number may overflow in a very large shard. Two pages then share a route.
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("value", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<u4"), ("value", "<i8")])
_PACKED_SCHEMA = "bucket bigint, shard bigint, pack binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a shard that share an anchor and a document."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_anchor_runs(
    texts: Ragged, width: int, n_buckets: int
) -> Iterator[_AnchorRuns]:
    """Yield a shard's anchor runs in bounded batches. An anchor's high 32 bits are its bucket."""
    anchor_bytes = max(round(_ANCHOR_FRACTION * width), 1)
    window_ends = np.maximum(texts.ends - width + 1, texts.starts)
    splits = np.union1d(texts.starts, window_ends)
    for base in range(0, len(texts.values) - width + 1, _MAX_CHUNK_WINDOWS):
        data = texts.values[base : base + _MAX_CHUNK_WINDOWS + width - 1]
        minima = _sliding_minima(
            rolling_hashes(data, anchor_bytes), width - anchor_bytes + 1
        )
        is_boundary = np.ones(len(minima) + 1, bool)
        is_boundary[1:-1] = minima[1:] != minima[:-1]
        is_boundary[
            splits[slice(*np.searchsorted(splits, [base, base + len(minima)]))] - base
        ] = True
        boundaries = np.flatnonzero(is_boundary) + base
        starts, ends = boundaries[:-1], boundaries[1:]
        hashes = mix(minima[starts - base])
        rows = texts.rows_at(starts)
        anchors = (hashes % (n_buckets << 32)).view(np.int64)
        in_bounds = starts < window_ends[rows]
        yield _AnchorRuns(
            anchors[in_bounds], rows[in_bounds], starts[in_bounds], ends[in_bounds]
        )


def _pack_anchors(
    anchors: np.ndarray, shards: np.ndarray, values: np.ndarray, dtype: np.dtype
) -> Columns:
    """Pack each run of anchors with the same bucket and shard into a :data:`_PACKED_SCHEMA` row."""
    records = np.empty(len(anchors), dtype)
    records["anchor"], records["value"] = anchors, values
    offsets = run_offsets(anchors >> 32, shards)
    packs = Ragged(records.view(np.uint8), offsets * dtype.itemsize)
    return [anchors[offsets[:-1]] >> 32, shards[offsets[:-1]], packs.to_binary()]


def _unpack_anchors(
    table: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the output of :func:`_pack_anchors` into anchors, shards and values, in pack order."""
    packs = Ragged.of_bytes(table["pack"].combine_chunks())
    records = packs.values.view(dtype)
    sizes = packs.lengths // dtype.itemsize
    buckets, shards = (
        np.repeat(table[name].to_numpy(), sizes) for name in ("bucket", "shard")
    )
    return buckets << 32 | records["anchor"], shards, records["value"].astype(np.int64)


def _sort_shard(shard: pa.Table) -> tuple[pa.Table, Ragged]:
    """Return the sorted shard and its text bytes. The order is stable across task retries."""
    shard = shard.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    return shard, Ragged.of_bytes(shard["text"].combine_chunks())


def _emit_anchor_occurrences(shard: pa.Table, width: int, n_buckets: int) -> Columns:
    """Pack a shard's anchors by bucket, with their first page and whether they occur in 2+ rows."""
    shard, texts = _sort_shard(shard)
    run_batches = [
        np.stack(runs[:3]) for runs in _iter_anchor_runs(texts, width, n_buckets)
    ]
    anchors, rows, starts = np.concatenate(
        [np.empty((3, 0), np.int64), *run_batches], axis=1
    )
    order = np.argsort(anchors)
    offsets = run_offsets(anchors[order])[:-1]
    first = np.minimum.reduceat(order, offsets)
    last = np.maximum.reduceat(order, offsets)
    anchors = anchors[first]
    occurrences = starts[first] // _PAGE_BYTES << 1
    occurrences |= rows[first] != rows[last]
    return _pack_anchors(
        anchors,
        np.full(len(anchors), shard["shard"][0].as_py()),
        occurrences,
        _OCCURRENCE_DTYPE,
    )


def _route_shared_anchors(bucket: pa.Table) -> Columns:
    """Assign routes to a bucket's anchors that occur in multiple rows, and pack them by shard."""
    anchors, shards, occurrences = _unpack_anchors(bucket, _OCCURRENCE_DTYPE)
    order = np.argsort(anchors)
    offsets = run_offsets(anchors[order])
    n_shards = np.diff(offsets)
    first_pages = np.minimum.reduceat(
        (shards << 32 | occurrences >> 1)[order], offsets[:-1]
    )
    is_shared = (n_shards > 1) | (occurrences[order[offsets[:-1]]] & 1 == 1)
    routes = np.empty_like(anchors)
    routes[order] = np.repeat(np.where(is_shared, first_pages, -1), n_shards)
    has_route = routes >= 0
    return _pack_anchors(
        anchors[has_route], shards[has_route], routes[has_route], _ROUTE_DTYPE
    )


def _extract_chunks(
    shard: pa.Table, route_table: pa.Table, width: int, n_buckets: int
) -> Columns:
    """Extract the maximal runs of a shard's windows that share a route, with their bytes."""
    shard, texts = _sort_shard(shard)
    shared_anchors, _, all_routes = _unpack_anchors(route_table, _ROUTE_DTYPE)
    order = np.argsort(shared_anchors)
    shared_anchors = shared_anchors[order]
    all_routes = all_routes[order]
    chunks = [np.empty((4, 0), np.int64)]
    for runs in _iter_anchor_runs(texts, width, n_buckets):
        is_shared, indices = find_sorted(shared_anchors, runs.anchors)
        routes = np.full(len(indices), -1)
        routes[is_shared] = all_routes[indices[is_shared]]
        offsets = run_offsets(routes, runs.rows)
        first, last = offsets[:-1], offsets[1:] - 1
        merged = np.stack(
            [routes[first], runs.rows[first], runs.starts[first], runs.ends[last]]
        )
        chunks.append(merged[:, is_shared[first]])
    routes, rows, starts, ends = np.concatenate(chunks, axis=1)
    doc_keys = (shard[name].to_numpy()[rows] for name in ("doc_id", "version"))
    contents = texts.spans(starts, ends + width - 1).to_binary()
    return [routes, *doc_keys, starts - texts.starts[rows], contents]


def find_shared_chunks(df: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Find candidate duplicate chunks in ``df`` (``doc_id``, ``version``, ``text``).

    The result has :data:`CHUNK_SCHEMA`. Every window of ``width`` bytes that occurs in two rows is
    fully contained in exactly one chunk of each, and those chunks have the same ``route``. The
    texts are shuffled once and read twice.
    """
    n_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        n_bytes // shard_bytes + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    sharded_df = df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "version"), F.lit(n_shards))
    )

    to_pack_table = make_table_builder(_PACKED_SCHEMA)
    to_chunk_table = make_table_builder(CHUNK_SCHEMA)
    occurrences_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: to_pack_table(_emit_anchor_occurrences(shard, width, n_shards)),
        _PACKED_SCHEMA,
    )
    routes_df = occurrences_df.groupBy("bucket").applyInArrow(
        lambda bucket: to_pack_table(_route_shared_anchors(bucket)), _PACKED_SCHEMA
    )
    cogrouped = sharded_df.groupBy("shard").cogroup(routes_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, routes: to_chunk_table(
            _extract_chunks(shard, routes, width, n_shards)
        ),
        CHUNK_SCHEMA,
    )
