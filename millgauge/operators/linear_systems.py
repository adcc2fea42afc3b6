"""Distributed conjugate gradient solver for sparse, symmetric linear systems.

The unknowns are hash-partitioned into blocks. A block's equations and vectors are arrays held in
one cached partition. In each iteration, a block sends every other block a single array with only
the values it needs, and just four sums are collected to the driver. The solver runs many small
iterations, so it uses RDDs to avoid query planning overhead.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.operators.rows import union_by_name
from millgauge.sources.folders import materialize, materialized, create_scratch_folder

# The solver has converged once the squared residual falls to this fraction of its initial value.
TOLERANCE = 1e-12
MAX_STEPS = 2_000

# Checkpointing the vectors truncates the lineage and limits recomputation after an executor loss.
STEPS_PER_CHECKPOINT = 20


class NoConvergenceError(ArithmeticError):
    """Raised when the solver fails to converge to its tolerance."""


# The RDD value type, keyed by block id. Its ``kind`` is one of:
# * ``equations``: the off-diagonal ``weights``, their ``rows``, and their ``columns`` as indexes
#   into the concatenated messages;
# * ``vectors``: the block's segment of each vector, and the indexes ``wanted`` by each block;
# * ``message``: a ``sender`` and the ``values`` of its search direction at those indexes.
_BlockRecord = SimpleNamespace


def _pack_block(block: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize a block into a single row.

    Sender and receiver both sort the unknowns by name, so messages don't need to include names.
    """
    is_off_diagonal = block["b"].is_valid()
    levels = block.filter(pc.invert(is_off_diagonal)).sort_by("a")
    off_diagonal = block.filter(is_off_diagonal)
    received = off_diagonal.group_by(["sender", "b"]).aggregate([])
    received = received.sort_by([("sender", "ascending"), ("b", "ascending")])
    rows = pc.index_in(off_diagonal["a"], levels["a"]).to_numpy()
    columns = pc.index_in(off_diagonal["b"], received["b"]).to_numpy()
    senders = off_diagonal["sender"].to_numpy()
    weights = off_diagonal["n_rows"].to_numpy()
    weights = weights.astype(np.min_scalar_type(weights.max(initial=0)))
    send_indexes = [
        np.unique(rows[senders == block_id]) for block_id in range(n_blocks)
    ]
    input_vectors = {name: levels[name].to_numpy() for name in ("diagonal", "residual")}
    initial_state = {
        "effect": np.zeros(len(levels)),
        "direction": input_vectors["residual"] / input_vectors["diagonal"],
    }
    equations = _BlockRecord(
        kind="equations", rows=rows, columns=columns, weights=weights
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "names": [levels["a"].to_pylist()],
            "equations": [pickle.dumps(equations)],
            "vectors": [
                pickle.dumps(
                    _BlockRecord(
                        kind="vectors",
                        wanted=send_indexes,
                        **input_vectors,
                        **initial_state,
                    )
                )
            ],
        }
    )


def _emit_messages(
    block: tuple[int, _BlockRecord],
) -> Iterator[tuple[int, _BlockRecord]]:
    block_id, state = block
    for receiver, indexes in enumerate(state.wanted):
        if len(indexes):
            yield receiver, _BlockRecord(
                kind="message", sender=block_id, values=state.direction[indexes]
            )


def _multiply_block(
    partition: Iterable[tuple[int, _BlockRecord]],
) -> Iterator[tuple[int, _BlockRecord]]:
    """Multiply a block's matrix rows by the search direction assembled from its messages."""
    records_by_kind = {"equations": {}, "vectors": {}, "message": {}}
    for block_id, record in partition:
        records_by_kind[record.kind][
            record.sender if record.kind == "message" else block_id
        ] = record
    for block_id, state in records_by_kind["vectors"].items():
        equations, messages = (
            records_by_kind["equations"][block_id],
            records_by_kind["message"],
        )
        received = np.concatenate(
            [[], *(messages[sender].values for sender in sorted(messages))]
        )
        off_diagonal_sums = np.bincount(
            equations.rows,
            equations.weights * received[equations.columns],
            len(state.diagonal),
        )
        yield block_id, _BlockRecord(
            **vars(state)
            | {"response": state.diagonal * state.direction + off_diagonal_sums}
        )


def _inner_products(own: _BlockRecord) -> np.ndarray:
    residual, matvec = own.residual, own.response
    pairs = ((residual, residual), (residual, matvec), (matvec, matvec))
    return np.sum(
        [own.direction * matvec, *(x * y / own.diagonal for x, y in pairs)], axis=1
    )


def _update_block_state(own: _BlockRecord, stride: float, carry: float) -> _BlockRecord:
    effect = own.effect + stride * own.direction
    residual = own.residual - stride * own.response
    direction = residual / own.diagonal + carry * own.direction
    return _BlockRecord(
        **vars(own) | {"effect": effect, "residual": residual, "direction": direction}
    )


@materialized
def solve_in_blocks(levels: DataFrame, links: DataFrame, n_blocks: int) -> DataFrame:
    """Solve a positive definite system and return the ``effect`` of each unknown ``a``.

    ``levels`` holds each unknown's ``diagonal`` coefficient and right-hand side (``residual``).
    ``links`` holds the off-diagonal coefficient ``n_rows``, once per pair of ``a`` and ``b``.
    """
    spark = levels.sparkSession
    initial_error = levels.selectExpr("sum(residual * residual / diagonal)").first()[0]
    if not initial_error:
        return levels.selectExpr("a", "0D AS effect")

    def get_block_id(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_blocks))

    entries = union_by_name(
        [levels, links, links.selectExpr("b AS a", "a AS b", "n_rows")]
    )
    grouped = entries.withColumns(
        {"block": get_block_id("a"), "sender": get_block_id("b")}
    ).groupBy("block")
    schema = "block bigint, names array<string>, equations binary, vectors binary"
    blocks = materialize(
        grouped.applyInArrow(lambda block: _pack_block(block, n_blocks), schema)
    )

    def deserialize_column(column: str) -> RDD:
        by_block = blocks.select("block", column).rdd.map(tuple).partitionBy(n_blocks)
        return by_block.mapValues(pickle.loads)

    equations = deserialize_column("equations").persist(StorageLevel.MEMORY_AND_DISK)
    vectors = deserialize_column("vectors")
    cached = []
    try:
        for step in range(1, MAX_STEPS + 1):
            messages = vectors.flatMap(_emit_messages).partitionBy(n_blocks)
            # The three RDDs share a partitioner, so their union keeps each block in one partition.
            block_records = spark.sparkContext.union([equations, vectors, messages])
            vectors = block_records.mapPartitions(
                _multiply_block, preservesPartitioning=True
            )
            cached.append(vectors.persist(StorageLevel.MEMORY_AND_DISK))
            curvature, error, cross_term, matvec_norm_sq = (
                vectors.values().map(_inner_products).sum()
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()

            step_size = error / curvature
            next_error = (
                error - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq
            )
            update_state = partial(
                _update_block_state, stride=step_size, carry=next_error / error
            )
            vectors = vectors.mapValues(update_state)
            if next_error <= initial_error * TOLERANCE:
                effects = vectors.mapValues(lambda own: own.effect.tolist())
                solution = spark.createDataFrame(
                    effects, "block bigint, effects array<double>"
                )
                named_effects = F.inline(F.arrays_zip("names", "effects")).alias(
                    "a", "effect"
                )
                return materialize(blocks.join(solution, "block").select(named_effects))
            if step % STEPS_PER_CHECKPOINT == 0:
                checkpoint_path = f"{create_scratch_folder(spark)}/vectors"
                vectors.saveAsPickleFile(checkpoint_path)
                vectors = spark.sparkContext.pickleFile(checkpoint_path).partitionBy(
                    n_blocks
                )
    finally:
        for rdd in (equations, *cached):
            rdd.unpersist()
    raise NoConvergenceError(f"The effects have not settled after {MAX_STEPS} steps.")
