"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

Corpus suffixes are partitioned so that those sharing a ``min_bytes`` prefix are colocated (see
:mod:`millgauge.llm.anchors`). Each partition holds duplicates of a few passages, which prefix-free
parsing sorts efficiently (see :mod:`millgauge.llm.suffix_arrays`). Identical windows are adjacent
in the suffix array, and only those in the earliest document are retained.

Oversized partitions are salted. Each salt bucket is deduplicated locally, and only the earliest
occurrences in each bucket go on to another suffix array pass. If a pass fails to halve the
remaining bytes, few duplicates are left, so the remaining windows are grouped by content instead.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.anchors import CHUNK_SCHEMA, find_shared_chunks
from millgauge.llm.batches import Columns, map_groups
from millgauge.llm.columns import (
    pack_extra_columns,
    let,
    text_or_empty,
    unpack_extra_columns,
)
from millgauge.llm.ragged import Ragged
from millgauge.llm.suffix_arrays import group_equal_windows
from millgauge.operators.joins import lookup
from millgauge.operators.rows import union_by_name
from millgauge.sources.folders import materialize, materialized

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MAX_CHARACTER_BYTES = 4


def _classify_windows(chunks: DataFrame, width: int, sort_bytes: int) -> DataFrame:
    """Return duplicate and undecided window spans. Only undecided spans carry ``content``."""

    def classify_batch(rows: pa.RecordBatch, _: np.ndarray) -> Columns:
        texts = Ragged.of_bytes(rows["content"])
        windows = group_equal_windows(texts, width)
        ids = np.repeat(rows["doc_id"].to_numpy(), texts.lengths)[windows.values]
        is_later = ids > np.repeat(
            np.minimum.reduceat(ids, windows.starts), windows.lengths
        )
        is_duplicate, is_undecided = np.zeros((2, len(texts.values)), bool)
        is_duplicate[windows.values], is_undecided[windows.values] = is_later, ~is_later
        is_undecided &= np.repeat(rows["salt"].is_valid(), texts.lengths)

        starts, ends = np.concatenate(
            [texts.runs(is_duplicate), texts.runs(is_undecided)], axis=1
        )
        ends += width - 1
        row_indices = texts.rows_at(starts)
        shifts = (rows["start"].to_numpy() - texts.starts)[row_indices]
        contents = texts.spans(
            starts, np.where(is_undecided[starts], ends, starts)
        ).to_binary()
        key_columns = (
            rows[name].take(row_indices) for name in ("route", "doc_id", "version")
        )
        return [*key_columns, starts + shifts, contents, ends + shifts]

    n_salts = F.ceil(F.sum(F.length("content")) / sort_bytes).alias("n_salts")
    skewed_keys = chunks.groupBy("route").agg(n_salts).filter("n_salts > 1")
    salt = F.pmod(F.xxhash64("doc_id", "start"), "n_salts")
    salted = chunks.join(materialize(skewed_keys), "route", "left").withColumn(
        "salt", salt
    )
    schema = f"{CHUNK_SCHEMA}, end bigint"
    return map_groups(
        salted.drop("n_salts"), ["route", "salt"], [], classify_batch, schema
    )


def _resolve_undecided_windows(undecided: DataFrame, width: int) -> DataFrame:
    """Return undecided windows that occur in an earlier document in another salt bucket."""

    def extract_window(offset: Column) -> Column:
        content = F.substring("content", offset + 1, F.lit(width))
        return F.struct(
            (F.col("start") + offset).alias("start"), content.alias("content")
        )

    offsets = F.sequence(F.lit(0), F.length("content") - width)
    windows = undecided.select(
        "doc_id", "version", F.inline(F.transform(offsets, extract_window))
    )
    first_occurrences = (
        windows.groupBy("content")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    duplicates = lookup(windows, first_occurrences, "content", "inner").filter(
        "doc_id > first_id"
    )
    return duplicates.select(
        "doc_id", "version", "start", (F.col("start") + width).alias("end")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Sorting starts and ends separately preserves gaps."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last_idx = F.size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_idx) | (end < F.get(starts, i + 1))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    all_starts = F.sort_array(spans["start"])
    all_ends = F.sort_array(spans["end"])
    return let(
        all_starts,
        lambda starts: let(all_ends, lambda ends: merge_sorted(starts, ends)),
    )


@materialized
def _find_repeated_spans(
    texts: DataFrame, width: int, shard_bytes: int, sort_bytes: int
) -> DataFrame:
    chunks = materialize(find_shared_chunks(texts, width, shard_bytes))
    is_duplicate = F.length("content") == 0
    duplicate_spans = []
    n_bytes = math.inf
    while n_bytes:
        classified = materialize(_classify_windows(chunks, width, sort_bytes))
        duplicate_spans.append(classified.filter(is_duplicate).drop("route", "content"))
        chunks = classified.filter(~is_duplicate).drop("end")
        prev_n_bytes = n_bytes
        n_bytes = chunks.agg(F.sum(F.length("content"))).first()[0] or 0
        if 2 * n_bytes > prev_n_bytes:
            duplicate_spans.append(_resolve_undecided_windows(chunks, width))
            break
    spans = union_by_name(duplicate_spans)
    by_text = spans.repartition("doc_id", "version").groupBy("doc_id", "version")
    spans_per_text = by_text.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return spans_per_text.withColumn("spans", _merge_spans(F.col("spans")))


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove ``spans`` from ``data`` and return the remaining bytes as a string."""

    def align_boundary(offset: Column, step: int) -> Column:
        def skip_continuation(position: Column, _: Column) -> Column:
            byte = F.substring(data, position + 1, F.lit(1))
            return F.when(byte.between(b"\x80", b"\xbf"), position + step).otherwise(
                position
            )

        n_steps = _MAX_CHARACTER_BYTES - 1 if whole_characters else 0
        return F.aggregate(
            F.array_repeat(F.lit(0), n_steps), offset.cast("int"), skip_continuation
        )

    def extract_segment(start: Column, end: Column) -> Column:
        aligned_start = align_boundary(start, 1)
        aligned_end = align_boundary(end, -1)
        return F.substring(data, aligned_start + 1, aligned_end - aligned_start).cast(
            "string"
        )

    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
    return F.concat_ws("", F.zip_with(starts, ends, extract_segment))


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 8 << 20,
    sort_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove ``min_bytes``-byte substrings of ``text`` that also occur in a lower ``doc_id``.

    Texts are compared as exact UTF-8 bytes of the original input. Three columns are added:
    ``removed_spans``, the ``start`` and ``end`` byte offsets of each maximal removed span;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, the same without partial characters.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Rows with a null id are not compared and keep their text. ``shard_bytes`` and
    ``sort_bytes`` bound how much a task scans and sorts at once, and do not affect the result.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text"
    )
    spans = _find_repeated_spans(texts, min_bytes, shard_bytes, sort_bytes)
    removed = F.col("removed_spans")
    join_cond = (removed["doc_id"] == F.col("doc_id")) & (
        removed["version"] == F.xxhash64("text")
    )
    with_spans = (
        documents.drop("removed_spans")
        .join(spans.select(F.struct("*").alias("removed_spans")), join_cond, "left")
        .withColumn(
            "removed_spans", F.coalesce(removed["spans"], F.array().cast(_SPANS_TYPE))
        )
    )
    data = text_or_empty().cast("binary")
    return with_spans.withColumns(
        {
            "kept_bytes": let(data, lambda x: _remove_spans(x, removed, False)).cast(
                "binary"
            ),
            "kept_text": let(data, lambda x: _remove_spans(x, removed, True)),
        }
    )


def deduplicate_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated passages from ``text`` and drop rows that become blank as a result."""
    result = remove_repeated_passages(pack_extra_columns(documents), min_bytes)
    is_unchanged = F.size("removed_spans") == 0
    result = result.withColumn(
        "text", F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    )
    return unpack_extra_columns(
        result.filter(is_unchanged | F.col("text").rlike(r"\S"))
    )
