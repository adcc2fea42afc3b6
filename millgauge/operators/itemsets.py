"""Frequent itemset mining by parallel pattern growth over deduplicated, weighted baskets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 64
_ITEMSET_SCHEMA = pa.schema({"items": pa.list_(pa.int32()), "freq": pa.int64()})


def count_baskets(
    rows: DataFrame, basket_col: str, item_col: str, item_names: Sequence[str]
) -> DataFrame:
    """Return each distinct basket's ``items`` (ascending indexes into ``item_names``) and ``freq``.

    Each basket is aggregated into a bitset. A basket with none of ``item_names`` counts as empty.
    """
    item_indexes = F.posexplode(F.lit(list(item_names)).cast("array<string>")).alias(
        "index", item_col
    )
    indexed = rows.join(
        F.broadcast(rows.sparkSession.range(1).select(item_indexes)), item_col, "left"
    )
    bitset_words = (
        F.expr(
            f"bit_or(if(index div {_WORD_BITS} = {n}, shiftleft(1L, index % {_WORD_BITS}), 0L))"
        )
        for n in range(len(item_names) // _WORD_BITS + 1)
    )
    baskets = indexed.groupBy(basket_col).agg(F.array(*bitset_words).alias("words"))
    is_set_sql = f"getbit(words[int(n div {_WORD_BITS})], n % {_WORD_BITS}) = 1"
    items_sql = f"filter(sequence(0, {len(item_names)}), n -> {is_set_sql}) AS items"
    return baskets.groupBy("words").count().selectExpr(items_sql, "count AS freq")


def _grow_itemsets(
    items: list[int], item_matrix: np.ndarray, weights: np.ndarray, min_count: int
) -> Iterator[dict]:
    """Yield ``items`` and its frequent supersets.

    ``item_matrix`` flags the lower-indexed items in each basket that contains ``items``.
    """
    yield {"items": items, "freq": int(weights.sum())}
    for item in np.flatnonzero(
        np.einsum("i,ij->j", weights, item_matrix) >= min_count
    ).tolist():
        has_item = item_matrix[:, item]
        yield from _grow_itemsets(
            [item, *items], item_matrix[has_item, :item], weights[has_item], min_count
        )


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the ``items`` and ``freq`` of every itemset found in at least ``min_count`` baskets.

    ``baskets`` is the output of :func:`count_baskets`. Itemsets that end in the same item are mined
    together from that item's distinct basket prefixes. Giving the most frequent items the lowest
    indexes minimizes the number of prefixes.
    """

    def mine_itemsets(pattern_base: pa.Table) -> pa.Table:
        item = pattern_base["item"][0].as_py()
        weights = pattern_base["freq"].to_numpy()
        prefixes = pattern_base["before"].combine_chunks()
        item_matrix = np.zeros((len(pattern_base), item), bool)
        item_matrix[
            pc.list_parent_indices(prefixes).to_numpy(), prefixes.flatten().to_numpy()
        ] = True
        itemsets = (
            _grow_itemsets([item], item_matrix, weights, min_count)
            if weights.sum() >= min_count
            else ()
        )
        return pa.Table.from_pylist(list(itemsets), _ITEMSET_SCHEMA)

    return (
        baskets.select("*", F.posexplode("items").alias("place", "item"))
        .groupBy("item", F.slice("items", 1, F.col("place")).alias("before"))
        .agg(F.sum("freq").alias("freq"))
        .groupBy("item")
        .applyInArrow(mine_itemsets, "items array<int>, freq bigint")
    )
