"""Additive models with one effect per machine, product, operator or other factor level.

A model is a table of ``factor``, ``level`` and ``effect``, in which the factor ``overall`` holds
the intercept. The number of levels grows with the plant, so a model is applied with joins rather
than broadcast as a coefficient vector.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.operators.grouping import split_for_grouping
from millgauge.operators.joins import lookup, with_global_aggregates
from millgauge.operators.linear_systems import (
    MAX_STEPS,
    TOLERANCE,
    NoConvergenceError,
    solve_in_blocks,
)
from millgauge.operators.rows import drop_null_rows, union_by_name
from millgauge.settings import LOCAL_SOLVE_ENTRIES
from millgauge.sources.folders import materialize

OVERALL = "overall"

# Approximate number of matrix entries per block in the distributed solver.
BLOCK_ENTRIES = 1_000_000


def with_summed_effects(
    rows: DataFrame, effects: DataFrame, factors: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the intercept plus the row's level effects (0 if null or unseen)."""
    intercept = effects.filter(F.col("factor") == OVERALL)
    rows = with_global_aggregates(rows, intercept, **{output_col: F.sum("effect")})
    for factor in factors:
        levels = effects.filter(F.col("factor") == factor).selectExpr(
            f"level AS {factor}", "effect"
        )
        effect_sum = F.col(output_col) + F.coalesce("effect", F.lit(0.0))
        rows = (
            lookup(rows, levels, factor)
            .withColumn(output_col, effect_sum)
            .drop("effect")
        )
    return rows


def fit_effects(
    rows: DataFrame, factors: Sequence[str], target: str, penalty: float
) -> DataFrame:
    """Fit a ridge regression of ``target`` on the string columns ``factors``.

    The result includes each level's ``n_rows``. The intercept is the target mean. The other effects
    minimize the squared error plus ``penalty`` times their sum of squares, which shrinks the effect
    of a level with few rows towards zero.

    One pass reduces the rows to the normal equations, built from level co-occurrence counts. Small
    systems are solved on the driver, and larger ones in blocks on the cluster.
    """
    entries = materialize(_count_co_occurrences(rows, factors, target))
    is_overall = F.col("a") == OVERALL
    is_diagonal = F.col("a") == F.col("b")
    mean = F.max(F.when(is_overall, F.col("summed") / F.col("n_rows")))
    n_entries, mean = entries.agg(F.count("*"), mean).first()

    off_diagonal = entries.filter(~is_diagonal).select("a", "b", "n_rows")
    levels = entries.filter(is_diagonal & ~is_overall).select(
        "a",
        (F.col("n_rows") + float(penalty)).alias("diagonal"),
        (F.col("summed") - F.col("n_rows") * (mean or 0.0)).alias("residual"),
    )
    if n_entries <= LOCAL_SOLVE_ENTRIES.get(rows.sparkSession):
        solution = _solve_in_memory(levels, off_diagonal)
    else:
        solution = solve_in_blocks(levels, off_diagonal, n_entries // BLOCK_ENTRIES + 2)
    key_parts = F.split("a", "=", 2)
    return (
        entries.filter(is_diagonal)
        .join(solution, "a", "left")
        .select(
            key_parts[0].alias("factor"),
            F.get(key_parts, 1).alias("level"),
            "n_rows",
            F.when(is_overall, mean).otherwise(F.col("effect")).alias("effect"),
        )
    )


def _count_co_occurrences(
    rows: DataFrame, factors: Sequence[str], target: str
) -> DataFrame:
    """Count the rows for each pair of levels ``a`` and ``b``, encoded as ``factor=level``.

    For diagonal entries (``a == b``), ``summed`` is the sum of the target for that level.

    Rows are partitioned by the first factor, so most pairs are aggregated within one task.
    Otherwise every task would emit its own partial count for a pair, and the shuffle volume per row
    would grow with the number of tasks.
    """

    def build_entry(a: str, b: str) -> Column:
        target_sum = F.col("summed") if a == b else F.lit(None).cast("double")
        return F.struct(
            F.col(a).alias("a"), F.col(b).alias("b"), target_sum.alias("summed")
        )

    parts = split_for_grouping(rows.select(*factors, target), factors[:1])
    aggregates = (
        F.count("*").alias("n_rows"),
        F.sum(target).cast("double").alias("summed"),
    )
    grouped = union_by_name(part.groupBy(*factors).agg(*aggregates) for part in parts)
    level_keys = {name: F.concat(F.lit(f"{name}="), name) for name in factors}
    keyed = grouped.withColumns({**level_keys, OVERALL: F.lit(OVERALL)})
    pairs = [*combinations_with_replacement(factors, 2), (OVERALL, OVERALL)]
    exploded = keyed.select(
        "n_rows", F.inline(F.array(*(build_entry(a, b) for a, b in pairs)))
    )
    sums = (F.sum(name).alias(name) for name in ("n_rows", "summed"))
    return drop_null_rows(exploded, "a", "b").groupBy("a", "b").agg(*sums)


def _solve_in_memory(levels: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Solve the system on the driver with the Jacobi-preconditioned conjugate gradient method."""
    spark, levels, off_diagonal = (
        levels.sparkSession,
        levels.toArrow(),
        off_diagonal.toArrow(),
    )
    a, b = (pc.index_in(off_diagonal[name], levels["a"]).to_numpy() for name in "ab")
    a, b, weight = (
        np.r_[a, b],
        np.r_[b, a],
        np.tile(off_diagonal["n_rows"].to_numpy(), 2),
    )
    diagonal = levels["diagonal"].to_numpy()
    residual = levels["residual"].to_numpy()

    effect = np.zeros(len(levels))
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(MAX_STEPS):
        if error <= initial_error * TOLERANCE:
            return spark.createDataFrame(pa.table({"a": levels["a"], "effect": effect}))
        matvec = diagonal * direction + np.bincount(
            a, weight * direction[b], len(levels)
        )
        step_size = error / (direction @ matvec)
        effect = effect + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise NoConvergenceError(f"The effects have not settled after {MAX_STEPS} steps.")
