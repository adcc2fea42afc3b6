"""Detect benchmark contamination in training documents, allowing for word substitutions.

Both sides are hashed with *spaced seeds*, masks that ignore some word positions (Ma, Tromp and Li,
2002). They are joined on the hash, and the context around each hit is compared. Before the join, a
size-bounded Bloom filter drops nearly all training hashes map-side, so no text and very few hashes
are shuffled. A benchmark that saturates the filter slows the job but does not change the result.

A seed is *hot* if it has many distinct contexts in the benchmark, e.g. when items share a template.
Instead of comparing its hits with every context, both sides expand it into *completions*, one for
each set of positions sufficient for a match. Each completion has a single context, which bounds the
join fan-out per hit.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import SLICE_BYTES, Columns, map_slices
from millgauge.llm.columns import (
    pack_extra_columns,
    let,
    unpack_extra_columns,
    sanitize_utf8,
)
from millgauge.llm.hashing import (
    PUNCTUATION_TABLE,
    mix,
    hash_multipliers,
    padded,
    skipgram_hashes,
    word_hashes,
)
from millgauge.llm.ragged import Ragged, spread
from millgauge.operators.joins import anti_join, semi_join
from millgauge.sources.folders import materialize, materialized

# The Bloom filter uses 64-bit slots, up to 32 MiB in total. Each seed sets a few bits in one slot.
_MAX_SLOT_BITS = 22
_SPARE_SLOT_BITS = 3
_BITS_PER_SEED = 5

# Padding for positions outside a text. The values differ so that padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1

# Returns the indices of the hashes to emit as rows.
_HashSelector = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines contamination as ``window`` consecutive words matching within ``max_substitutions``.

    A shorter item must occur in full, and is ignored if it is too short for every mask. In a mask,
    1 marks a hashed word and 0 an ignored one. To avoid false negatives, every combination of
    substituted positions must leave at least one mask placement intact.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.places
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {substituted}.")

    @property
    def places(self) -> list[list[int]]:
        """The offsets of the hashed words in each mask."""
        return [
            [k for k, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words by which a window can start before a hit."""
        return self.window - 1 - min(offsets[-1] for offsets in self.places)

    @property
    def min_equal(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.max_substitutions

    def completions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context position sets sufficient for a match, and which sets cover each mask.

        Each set is a boolean row: either a window minus its substitutions, or a whole short item.
        """
        position_sets = set()
        for start in range(self.lead + 1):
            position_sets.update(
                combinations(range(start, start + self.window), self.min_equal)
            )
            position_sets.update(
                tuple(range(start, start + n)) for n in range(1, self.min_equal)
            )
        flags = np.array(
            [
                np.isin(np.arange(self.lead + self.window), x)
                for x in sorted(position_sets)
            ]
        )
        return flags, np.array(
            [flags[:, self.lead :][:, x].all(axis=1) for x in self.places]
        )


def _hash_words(texts: pa.Array) -> Ragged:
    """Tokenize each text into lowercase alphanumeric words and hash them."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return word_hashes(Ragged.of_bytes(normalized), PUNCTUATION_TABLE)


def _select_all(hashes: np.ndarray) -> np.ndarray:
    return np.arange(len(hashes))


def _context_lists(contexts: np.ndarray) -> pa.Array:
    n_rows, width = contexts.shape
    return Ragged(
        contexts.ravel().view(np.int64), np.arange(n_rows + 1) * width
    ).to_lists()


def _extract_seeds(
    texts: DataFrame, overlap: OverlapConfig, pad_value: int, selector: _HashSelector
) -> DataFrame:
    """Extract seeds from ``texts`` (``id``, ``text``), keeping those that pass ``selector``."""
    context_offsets = np.arange(-overlap.lead, overlap.window)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        words = _hash_words(batch["text"])
        flat, starts = padded(words, overlap.window, pad_value)
        seeds_by_mask = []
        for mask_id, offsets in enumerate(overlap.places):
            positions = spread(starts, np.maximum(words.lengths - offsets[-1], 0))
            hashes = skipgram_hashes(flat, offsets)[positions]
            selected = selector(hashes)
            mask_ids = np.full(len(selected), mask_id)
            seeds_by_mask.append(
                np.stack(
                    [hashes[selected].view(np.int64), mask_ids, positions[selected]]
                )
            )
        hashes, mask_ids, positions = np.concatenate(seeds_by_mask, axis=1)
        row_indices = np.searchsorted(starts, positions, "right") - 1
        return [
            hashes,
            _context_lists(flat[positions[:, None] + context_offsets]),
            mask_ids,
            batch["id"].take(row_indices),
            positions - starts[row_indices],
            words.lengths[row_indices],
        ]

    schema = "seed bigint, context array<bigint>, mask int, id bigint, position bigint, n_words bigint"
    return map_slices(texts, extract_batch, schema)


def _expand_hot_seeds(
    seeds: DataFrame,
    hot_seeds: DataFrame,
    overlap: OverlapConfig,
    pad_value: int,
    selector: _HashSelector,
) -> DataFrame:
    """Replace each hot seed in ``seeds`` with its completions that pass ``selector``.

    A completion's context keeps only the hashed words; other positions are set to ``pad_value``.
    """
    flags, includes_mask = overlap.completions()
    multipliers = hash_multipliers(flags.shape[1])
    passthrough_cols = seeds.drop("seed", "context").columns

    def expand_batch(batch: pa.RecordBatch) -> Columns:
        words = (
            Ragged.of_lists(batch["context"])
            .values.view(np.uint64)
            .reshape(len(batch), -1)
        )
        row_indices, set_indices = np.nonzero(includes_mask[batch["mask"].to_numpy()])
        contexts = np.where(
            flags[set_indices], words[row_indices], np.uint64(pad_value)
        )
        hashes = mix(np.einsum("ij,ij,j->i", contexts, flags[set_indices], multipliers))
        selected = selector(hashes)
        passthrough = batch.select(passthrough_cols).take(row_indices[selected]).columns
        return [
            hashes[selected].view(np.int64),
            _context_lists(contexts[selected]),
            *passthrough,
        ]

    hot_rows = semi_join(seeds, hot_seeds, "seed").select(
        "seed", "context", *passthrough_cols
    )
    slice_bytes = SLICE_BYTES // includes_mask.sum(axis=1).max()
    expanded = map_slices(
        hot_rows, expand_batch, hot_rows.schema.toNullable().toDDL(), slice_bytes
    )
    return anti_join(seeds, hot_seeds, "seed").unionByName(expanded)


def _deduplicate_seed_contexts(seeds: DataFrame) -> DataFrame:
    """Deduplicate benchmark seeds by seed, context and ``n_needed``, keeping the lowest item id."""
    grouped = seeds.groupBy("seed", "context", "n_needed")
    return materialize(
        grouped.agg(F.min("mask").alias("mask"), F.min("id").alias("id"))
    )


def _build_bloom_filter(seeds: DataFrame) -> _HashSelector:
    """Build a Bloom filter over ``seeds`` and return a selector for the hashes it might contain."""
    slot_bits = min(seeds.count().bit_length() + _SPARE_SLOT_BITS, _MAX_SLOT_BITS)
    shifts = range(0, 6 * _BITS_PER_SEED, 6)
    seed_bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in shifts
    )
    occupied = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - slot_bits).alias("slot"))
        .agg(F.bit_or(F.expr(seed_bits_sql)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.uint64)
    slots[occupied["slot"].to_numpy()] = occupied["bits"].to_numpy().view(np.uint64)

    def select_candidates(hashes: np.ndarray) -> np.ndarray:
        bits = slots[(hashes >> 64 - slot_bits).view(np.int64)]
        candidates = np.flatnonzero(bits)
        for shift in shifts:
            candidates = candidates[
                bits[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    return select_candidates


def _matched_positions(overlap: OverlapConfig) -> Column:
    """Return matching word positions from the windows around a hit that reach ``n_needed``."""
    window_bits = [
        (2**overlap.window - 1) << start for start in range(overlap.lead + 1)
    ]
    offsets = range(overlap.lead + overlap.window)

    def find_positions(match_bits: Column) -> Column:
        windows = (match_bits.bitwiseAND(bits) for bits in window_bits)
        qualifying = (
            F.when(F.bit_count(w) >= F.col("n_needed"), w).otherwise(0) for w in windows
        )
        return let(reduce(lambda a, b: a.bitwiseOR(b), qualifying), bits_to_positions)

    def bits_to_positions(bitmask: Column) -> Column:
        matched = F.filter(
            F.lit(list(offsets)), lambda offset: F.bit_get(bitmask, offset) == 1
        )
        return F.transform(
            matched, lambda offset: F.col("position") - overlap.lead + offset
        )

    is_equal = (F.col("context")[k] == F.col("item_context")[k] for k in offsets)
    bits = (F.shiftleft(flag.cast("bigint"), k) for k, flag in enumerate(is_equal))
    return let(reduce(operator.add, bits), find_positions)


@materialized
def _find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    max_wordings: int,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("id"), sanitize_utf8()
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitize_utf8()
    )
    n_needed = F.least("n_words", F.lit(overlap.min_equal))
    item_seeds = _deduplicate_seed_contexts(
        _extract_seeds(items, overlap, _BEYOND_ITEM, _select_all).withColumn(
            "n_needed", n_needed
        )
    )
    hits = _extract_seeds(
        texts, overlap, _BEYOND_DOCUMENT, _build_bloom_filter(item_seeds)
    )

    hot_seeds = materialize(
        item_seeds.groupBy("seed").count().filter(F.col("count") > max_wordings)
    )
    if not hot_seeds.isEmpty():
        item_seeds = _deduplicate_seed_contexts(
            _expand_hot_seeds(item_seeds, hot_seeds, overlap, _BEYOND_ITEM, _select_all)
        )
        hits = materialize(hits)
        hits = _expand_hot_seeds(
            hits, hot_seeds, overlap, _BEYOND_DOCUMENT, _build_bloom_filter(item_seeds)
        )

    item_seeds = item_seeds.selectExpr(
        "seed", "context AS item_context", "n_needed", "id AS item_id"
    )
    word_position = F.explode(_matched_positions(overlap)).alias("word")
    matches = hits.join(item_seeds, "seed").select("id", "item_id", word_position)
    sources = matches.groupBy("id", "word").agg(F.min("item_id").alias("item_id"))
    return sources.groupBy("id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_list("word")).alias("leaked_words"),
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    max_wordings: int = 256,
) -> DataFrame:
    """Add ``item_ids``, ``leaked_words`` and ``contaminated`` columns to ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Matching ignores case and punctuation. ``leaked_words`` holds the zero-based positions of the
    matching words and ``item_ids`` their source items. A word that matches several items is
    attributed to the lowest item id.

    Null and empty texts match nothing. Items with a null id still match but are omitted from
    ``item_ids``. Rows with the same ``doc_id``, including null, share their results. Seeds with
    more than ``max_wordings`` distinct contexts are treated as hot, which only affects performance.
    """
    match = F.col("contaminated")
    matches = _find_contamination(documents, benchmark, overlap, max_wordings)
    matches = matches.select(F.struct("*").alias("contaminated"))
    join_condition = match["id"].eqNullSafe(F.col("doc_id"))
    empty_array = F.array().cast("array<bigint>")
    array_cols = {
        name: F.coalesce(match[name], empty_array)
        for name in ("item_ids", "leaked_words")
    }
    joined = documents.drop("contaminated").join(matches, join_condition, "left")
    return joined.withColumns(array_cols | {"contaminated": match.isNotNull()})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, leaving the other rows unchanged."""
    flagged = flag_contamination(pack_extra_columns(documents), benchmark, overlap)
    return unpack_extra_columns(flagged.filter("NOT contaminated"))
