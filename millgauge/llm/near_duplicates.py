"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one *representative*.
2. Each representative is indexed by its *tokens*, the (coordinate, value) pairs of its signature.
3. Prefix filtering: signatures that collide in T of K coordinates share one of their K - T + 1
   rarest tokens, so only those posting lists are merged. The longer lists are skipped, and their
   collisions are counted from the signatures of the candidate pairs (Li, Lu and Lu, 2008).
4. Pairs with T collisions are verified on their full sets and grouped into connected components.

Pairs are never materialized as rows. Each posting list is partitioned into *tiles* of bounded size,
and one task per tile returns only its spanning edges. A long list is first processed in random
blocks, which connects any large near-duplicate cluster at linear cost. Documents still outside the
list's largest group are then compared with all the others, so that no edge is missed.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgauge.llm import minhash
from millgauge.llm.batches import Columns, map_groups, map_slices
from millgauge.llm.minhash import SimilarityConfig
from millgauge.llm.ragged import Ragged
from millgauge.operators.components import with_component
from millgauge.operators.joins import lookup, with_group_aggregates
from millgauge.sources.folders import materialize, materialized

# When sizing blocks, a long document counts as one document per this many shingles.
_SHINGLES_PER_PLACE = 4096
_COORDINATE_BITS = 16

# The text hash (version) distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "version"]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle count, fingerprint and MinHash signature for each ``doc_id``."""

    def sketch_batch(rows: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(rows["text"], similarity.shingle_words)
        return [
            rows["doc_id"],
            rows["version"],
            sets.lengths,
            minhash.fingerprints(sets).to_binary(),
            minhash.minhash_signatures(sets, similarity.n_coordinates).to_lists(),
        ]

    schema = "doc_id bigint, version bigint, n_shingles bigint, fingerprint binary, signature array<int>"
    return _deduplicate_by_key(map_slices(texts, sketch_batch, schema), "doc_id")


def _deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min(F.struct("*")).alias("row")).select("row.*")


def _build_prefixes(representatives: DataFrame, min_collisions: int) -> DataFrame:
    """Add a ``prefix`` of the rarest shared tokens, dropping documents with too few to match."""
    token = F.shiftleft(F.col("col").cast("bigint"), _COORDINATE_BITS) + F.col("pos")
    postings = representatives.select("doc_id", F.posexplode("signature"))
    postings = postings.select("doc_id", token.alias("token"))
    shared_tokens = materialize(postings.groupBy("token").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    prefix_length = F.size("tokens") - min_collisions + 1
    prefixes = (
        postings.join(shared_tokens, "token")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(rarest_first.alias("tokens"))
        .filter(prefix_length > 0)
        .select("doc_id", F.slice("tokens", 1, prefix_length).alias("prefix"))
    )
    return representatives.drop("fingerprint").join(prefixes, "doc_id")


def _build_postings(prefixes: DataFrame, block_documents: int) -> DataFrame:
    """Build posting lists for the tokens that appear in at least two prefixes.

    Each posting has ``token``, ``doc_id``, ``place`` (the token's position in the prefix), ``load``
    (the document's weight) and ``n_blocks`` (the number of blocks in its posting list).
    """
    load = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE), F.lit(block_documents // 2)
    )
    entries = F.posexplode("prefix").alias("place", "token")
    postings = prefixes.select(entries, "doc_id", load.alias("load"))
    token_stats = (
        postings.groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.ceil(F.sum("load") / block_documents).alias("n_blocks"),
        )
        .filter("n > 1")
    )
    return lookup(postings, token_stats.drop("n"), "token", "inner")


def _random_block(n_blocks: Column | str, *salts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "token", *salts), n_blocks)


def _tiles_within_blocks(postings: DataFrame) -> DataFrame:
    """Assign one tile to each short posting list and to each random block of a long one.

    A pair is compared only in its first common list. Each document is therefore assigned twice in
    its first long list, so that the blocks of a large cluster still overlap.
    """
    first_long = F.min(F.expr("if(n_blocks > 1, place, NULL)")).over(
        Window.partitionBy("doc_id")
    )
    counted = postings.withColumn(
        "n_deals", F.when(F.col("place") == first_long, 2).otherwise(1)
    )
    replicas = counted.withColumn("deal", F.explode(F.sequence(F.lit(1), "n_deals")))
    tile = F.xxhash64("token", "deal", _random_block("n_blocks", "deal"))
    doc = F.col("doc_id")
    return replicas.select(
        tile.alias("tile"), "token", doc, doc.alias("side"), doc.alias("group")
    )


def _tiles_across_groups(postings: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that pair each block outside a list's largest ``group`` with all its blocks."""
    group_loads = postings.groupBy("token", "group").agg(F.sum("load").alias("load"))
    token_stats = group_loads.groupBy("token").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        F.ceil(F.max("load") / block_documents).alias("n_inside"),
        F.ceil((F.sum("load") - F.max("load")) / block_documents).alias("n_outside"),
    )
    in_largest_group = F.col("group") == F.col("largest")
    n_outside = F.col("n_outside")
    block = F.when(in_largest_group, n_outside + _random_block("n_inside"))
    n_paired_blocks = F.when(in_largest_group, n_outside).otherwise(
        n_outside + F.col("n_inside")
    )
    block_pairs = (
        lookup(postings, token_stats.filter(n_outside > 0), "token", "inner")
        .withColumn("block", block.otherwise(_random_block(n_outside)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    )
    tile = F.xxhash64("token", F.least("block", "other"), F.greatest("block", "other"))
    side = F.expr("if(block = other, doc_id, block)")
    return block_pairs.select(
        tile.alias("tile"), "token", "doc_id", side.alias("side"), "group"
    )


def _find_candidates(
    tiles: DataFrame, prefixes: DataFrame, min_collisions: int
) -> DataFrame:
    """Return the documents in each tile's candidate pairs, with their higher-id ``partners``."""

    def match_signatures(rows: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
        signatures = Ragged.of_lists(rows["signature"]).values.reshape(len(rows), -1)
        earlier = Ragged.of_lists(rows["earlier"])
        is_earlier = np.zeros(signatures.shape, bool)
        is_earlier[earlier.owners(), earlier.values] = True
        exclusion_keys = [rows["side"].to_numpy(), rows["group"].to_numpy()]
        left, right = minhash.find_colliding_pairs(
            signatures, is_earlier, tile_offsets, exclusion_keys, min_collisions
        )
        order = np.argsort(left)
        matched_rows = np.union1d(left, right)
        offsets = np.searchsorted(left[order], np.append(matched_rows, len(rows)))
        partners = Ragged(rows["doc_id"].to_numpy()[right[order]], offsets)
        return [
            *rows.select(key_columns).take(matched_rows).columns,
            partners.to_lists(),
        ]

    key_columns = ["tile", *_TEXT_KEY, "group"]
    earlier_tokens = F.expr("slice(prefix, 1, int(array_position(prefix, token)) - 1)")
    coordinates = F.transform(
        earlier_tokens, lambda x: F.pmod(x, 2**_COORDINATE_BITS).cast("int")
    )
    members = tiles.join(prefixes, "doc_id")
    members = members.select(
        *key_columns, "side", "signature", coordinates.alias("earlier")
    )
    schema = "tile bigint, doc_id bigint, version bigint, group bigint, partners array<bigint>"
    return map_groups(members, ["tile"], ["doc_id"], match_signatures, schema)


def _confirmed(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates on full shingle sets and return edges (``a``, ``b``) between groups."""

    def verify_candidates(rows: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
        sets = minhash.shingle_sets(rows["text"], similarity.shingle_words)
        doc_ids = rows["doc_id"].to_numpy()
        partner_ids = Ragged.of_lists(rows["partners"])
        partners_by_tile = partner_ids.joined(tile_offsets)
        indices = [
            start + np.searchsorted(doc_ids[start:end], partners_by_tile.row(tile))
            for tile, (start, end) in enumerate(pairwise(tile_offsets))
        ]
        partners = Ragged(np.concatenate(indices), partner_ids.offsets)
        groups = rows["group"].to_numpy()
        edges = minhash.find_spanning_edges(
            sets, partners, groups, similarity.min_percent
        )
        return list(np.array(edges, np.int64).reshape(-1, 2).T)

    members = candidates.join(texts, _TEXT_KEY)
    return map_groups(
        members, ["tile"], ["doc_id"], verify_candidates, "a bigint, b bigint"
    )


@materialized
def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, similarity))
    representatives = materialize(
        _deduplicate_by_key(sketches.filter("n_shingles > 0"), "fingerprint")
    )
    prefixes = materialize(_build_prefixes(representatives, similarity.min_collisions))
    postings = materialize(_build_postings(prefixes, block_documents))
    indexed_keys = prefixes.select(*_TEXT_KEY).join(postings, "doc_id", "left_semi")
    texts = materialize(
        texts.dropDuplicates(_TEXT_KEY).join(indexed_keys, _TEXT_KEY, "left_semi")
    )

    def merge_groups(groups: DataFrame, tiles: DataFrame) -> DataFrame:
        candidates = materialize(
            _find_candidates(tiles, prefixes, similarity.min_collisions)
        )
        if candidates.isEmpty():
            return groups
        components = with_component(
            groups, "group", _confirmed(candidates, texts, similarity)
        )
        return materialize(
            components.select("doc_id", F.col("component").alias("group"))
        )

    groups = prefixes.select("doc_id", F.col("doc_id").alias("group"))
    groups = merge_groups(groups, _tiles_within_blocks(postings))
    long_lists = postings.filter("n_blocks > 1").join(groups, "doc_id")
    groups = merge_groups(groups, _tiles_across_groups(long_lists, block_documents))

    group_min_ids = with_group_aggregates(groups, "group", smallest=F.min("doc_id"))
    min_id_by_fingerprint = representatives.join(
        group_min_ids, "doc_id", "left"
    ).select("fingerprint", F.coalesce("smallest", "doc_id").alias("smallest"))
    return lookup(
        sketches.drop("signature"), min_id_by_fingerprint, "fingerprint"
    ).select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = 256,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component of near-duplicates, and only that
    document is ``kept``. Texts that are null or have no words match nothing. Rows with a null id
    are excluded, and duplicate ids resolve to the text with the lowest hash. ``block_documents``
    bounds the work and memory per task and does not affect the result.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text"
    )
    groups = _find_duplicate_components(texts, similarity, max(block_documents, 2))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, plus all rows with a null id.

    Rows are also deduplicated on id and text. That step shuffles only rows with duplicate ids.
    """
    dropped_ids = (
        find_near_duplicate_groups(documents, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    retained = documents.join(materialize(dropped_ids), "doc_id", "left_anti")
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().filter("count > 1").dropna()
    )
    if duplicate_ids.isEmpty():
        return retained
    deduped = retained.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return retained.join(duplicate_ids, "doc_id", "left_anti").union(deduped)
