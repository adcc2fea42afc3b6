"""Joins that handle skewed keys.

Batch joins here never force a broadcast. Adaptive query execution (AQE) broadcasts a side whose
measured size is under the threshold, and otherwise shuffles both sides and splits skewed
partitions at runtime.

AQE splits them only if both inputs come directly from a shuffle and nothing downstream relies on
the join's output partitioning. A side that was just aggregated by the join key, or a ``groupBy`` on
the key right after the join, silently leaves the hot key in one task. Adding the key's hash as a
leading join column forces dedicated shuffles for the join, so its partitions can always be split.

AQE detects skew by compressed partition size, so it can miss a key with many near-identical rows,
or one that fans out in the join. The salted joins here detect such keys by row count instead.

AQE does not apply to stateful streams. For those, the static side's size is estimated first, and
it is broadcast if it is small enough and salted otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millgauge.settings import SLICE_ROWS, STREAM_BROADCAST_BYTES, STREAM_SALT_BUCKETS
from millgauge.sources.folders import materialize

JoinKeys = str | Sequence[str]

_SALT_COLUMN = "_spread"

# Only the most skewed keys are salted. Any key beyond this limit has under 0.1% of the rows.
MAX_SALTED_KEYS = 1_024
SAMPLES_PER_SALT = 32


def _normalize_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _estimate_size_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def lookup(
    rows: DataFrame, table: DataFrame, keys: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have at most one row per key.

    The join keys must have the same names and types on both sides, and come first in the result.
    Null keys never match. ``rows`` may be a streaming DataFrame.
    """
    spark = rows.sparkSession
    key_cols = _normalize_keys(keys)
    if not rows.isStreaming:
        left_salt = right_salt = F.xxhash64(*key_cols)
    elif _estimate_size_bytes(table) <= STREAM_BROADCAST_BYTES.get(spark):
        return rows.join(F.broadcast(table), key_cols, how)
    else:
        n_salts = STREAM_SALT_BUCKETS.get(spark)
        left_salt = F.spark_partition_id() % n_salts
        right_salt = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    left = rows.withColumn(_SALT_COLUMN, left_salt)
    right = table.withColumn(_SALT_COLUMN, right_salt)
    return left.join(right, [_SALT_COLUMN, *key_cols], how).drop(_SALT_COLUMN)


def _count_by_key_hash(rows: DataFrame, keys: JoinKeys, count_col: str) -> DataFrame:
    return rows.groupBy(F.xxhash64(*_normalize_keys(keys)).alias("key")).agg(
        F.count("*").alias(count_col)
    )


def _collect_skewed_keys(salt_counts: DataFrame) -> list[Row]:
    return (
        salt_counts.filter("n_salts > 1")
        .orderBy(F.desc("n_salts"))
        .take(MAX_SALTED_KEYS)
    )


def _join_with_salts(
    rows: DataFrame,
    other: DataFrame,
    keys: JoinKeys,
    how: str,
    skewed_keys: Sequence[Row],
) -> DataFrame:
    """Join after salting ``rows`` into ``n_salts`` buckets per hashed ``key`` in ``skewed_keys``.

    Matching rows of ``other`` are replicated to every bucket. The salt includes the input partition
    id, which spreads out exact duplicates and, unlike a random salt, is stable across task retries.
    """
    key_cols = _normalize_keys(keys)
    left_salt = right_salt = key_hash = F.xxhash64(*key_cols)
    if skewed_keys:
        n_salts_by_key = F.expr(
            f"map({', '.join(f'{row.key}L, {row.n_salts}' for row in skewed_keys)})"
        )
        n_salts = F.when(
            key_hash.isin([row.key for row in skewed_keys]), n_salts_by_key[key_hash]
        ).otherwise(1)
        salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), n_salts)
        other = other.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        left_salt = F.xxhash64(key_hash, salt)
        right_salt = F.xxhash64(key_hash, _SALT_COLUMN)
    left = rows.withColumn(_SALT_COLUMN, left_salt)
    right = other.withColumn(_SALT_COLUMN, right_salt)
    return left.join(right, [_SALT_COLUMN, *key_cols], how).drop(_SALT_COLUMN)


def salted_lookup(rows: DataFrame, table: DataFrame, keys: JoinKeys) -> DataFrame:
    """Join like :func:`lookup`, salting any skewed keys detected in a sample of ``rows``.

    Without skewed keys this falls back to a plain left join, which avoids reshuffling a ``table``
    that was just aggregated by key and adds no hash column to the shuffled rows.
    """
    slice_rows = SLICE_ROWS.get(rows.sparkSession)
    samples_per_salt = min(SAMPLES_PER_SALT, slice_rows)
    sample = rows.select(*_normalize_keys(keys)).sample(
        samples_per_salt / slice_rows, seed=1
    )
    salt_counts = _count_by_key_hash(sample, keys, "n").withColumn(
        "n_salts", F.ceil(F.col("n") / samples_per_salt)
    )
    if skewed_keys := _collect_skewed_keys(salt_counts):
        return _join_with_salts(rows, table, keys, "left", skewed_keys)
    return rows.join(table, _normalize_keys(keys), "left")


def salted_inner_join(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Perform a many-to-many inner join, salting the keys that produce many output rows.

    A key with N output rows has at least sqrt(N) rows on one side, so sampling detects it.
    """
    key_cols = _normalize_keys(keys)
    slice_rows = SLICE_ROWS.get(rows.sparkSession)
    fraction = min(SAMPLES_PER_SALT / math.sqrt(slice_rows), 1.0)

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        sample = df.select(*key_cols).sample(fraction, seed=1)
        return sample.select(
            F.xxhash64(*key_cols).alias("key"), F.lit(is_left).alias("is_own")
        )

    def estimate_row_count(is_left: bool) -> Column:
        return F.greatest(
            F.ceil(F.count_if(F.col("is_own") == is_left) / fraction), F.lit(1)
        )

    samples = sample_keys(rows, True).union(sample_keys(other, False))
    key_counts = samples.groupBy("key").agg(
        estimate_row_count(True).alias("n"), estimate_row_count(False).alias("m")
    )
    n_salts = F.least("n", F.ceil(F.col("n") / slice_rows * F.col("m")))
    return _join_with_salts(
        rows,
        other,
        keys,
        "inner",
        _collect_skewed_keys(key_counts.withColumn("n_salts", n_salts)),
    )


def materialize_distinct_keys(rows: DataFrame, keys: JoinKeys) -> DataFrame:
    """Materialize the distinct keys of ``rows`` so Spark knows their size when planning a join.

    Spark estimates a filtered table at its unfiltered size, and would otherwise shuffle the other
    side before discovering that a broadcast join is possible.
    """
    return materialize(rows.select(*_normalize_keys(keys)).distinct())


def semi_join(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``other``, which may contain duplicate keys."""
    return lookup(
        rows, other.select(*_normalize_keys(keys)).distinct(), keys, "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``other``."""
    return lookup(
        rows, other.select(*_normalize_keys(keys)).distinct(), keys, "left_anti"
    )


def with_match_flag(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the row's key exists in ``other``, otherwise false."""
    flagged_keys = (
        other.select(*_normalize_keys(keys))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return lookup(rows, flagged_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def with_group_aggregates(
    rows: DataFrame, keys: JoinKeys, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, without moving a group to one task as a window would."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return lookup(rows, rows.groupBy(*_normalize_keys(keys)).agg(*agg_exprs), keys)


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all of ``source`` to every row, using a single scalar subquery."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    subquery = source.agg(F.struct(*agg_exprs)).scalar()
    return (
        rows.withColumn("_overall", subquery).select("*", "_overall.*").drop("_overall")
    )
