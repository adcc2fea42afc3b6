"""Row-level DataFrame helpers."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.operators.grouping import aggregate_by_rare


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and matching condition, with its label in ``label_col``."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    matched_df = df.filter(reduce(operator.or_, conditions.values()))
    return drop_null_rows(
        matched_df.withColumn(label_col, F.explode(labels)), label_col
    )


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows missing from ``existing_df``, using its columns and null-safe equality.

    Unlike ``subtract``, this is a single aggregation, so duplicates combine before the shuffle.
    """
    combined_df = union_by_name([df, existing_df.withColumn("_is_known", F.lit(True))])
    counts_df = aggregate_by_rare(
        combined_df, existing_df.columns, F.count("_is_known").alias("_n_known")
    )
    return counts_df.filter("_n_known = 0").drop("_n_known")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``. Nulls sort first, strings by code point.

    Returns only the key and sort columns. Aggregating combines duplicates before the shuffle.
    """
    max_row = F.max(F.struct(*order_by)).alias("_greatest")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_greatest.*")
