"""Build range predicates from a batch's keys to enable data skipping on sorted tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
_PREFIX_LENGTHS = range(1, 25)


def _build_range_predicate(column: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a binary search over ascending ranges, using comparisons that push down to Parquet."""
    if len(ranges) == 1:
        return f"({column} >= {ranges[0][0]} AND {column} <= {ranges[0][1]})"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"({column} <= {lower[-1][1]} AND {_build_range_predicate(column, lower)} OR "
        f"{column} >= {upper[0][0]} AND {_build_range_predicate(column, upper)})"
    )


def build_pushdown_filter(column: str, df: DataFrame) -> Column:
    """Build a literal predicate matching all ``column`` values in ``df``, with few false positives.

    The values (strings, dates or integers) are grouped by the longest string prefix that yields
    at most roughly :data:`MAX_RANGES` groups. Each group becomes one range. This separates a
    batch's recent ids and its few late-arriving ones from the many ids in between.
    """
    quoted_col = f"`{column}`"
    dtype = dict(df.dtypes)[column]
    values_df = df.selectExpr(f"{quoted_col} AS value")
    if dtype != "string":
        # Dates and time slots repeat, so deduplicating leaves few rows to count per prefix length.
        values_df = values_df.distinct()
    values_df = values_df.selectExpr("value", "string(value) AS text")
    count_exprs = (
        f"approx_count_distinct(left(text, {n}), 0.2)" for n in _PREFIX_LENGTHS
    )
    prefix_counts = zip(
        _PREFIX_LENGTHS, values_df.selectExpr(*count_exprs).first(), strict=True
    )
    prefix_length = max(
        (length for length, n in prefix_counts if n <= MAX_RANGES), default=0
    )
    ranges_df = values_df.groupBy(F.expr(f"left(text, {prefix_length})")).agg(
        F.min("value"), F.max("value")
    )
    ranges = [(low, high) for _, low, high in ranges_df.collect()]

    merged: list[list] = []
    for low, high in sorted(bounds for bounds in ranges if None not in bounds):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    literals = [
        [f"CAST(string(X'{str(x).encode().hex()}') AS {dtype})" for x in r]
        for r in merged
    ]
    predicate = _build_range_predicate(quoted_col, literals) if literals else "false"
    return F.expr(
        f"{predicate} OR {quoted_col} IS NULL" if (None, None) in ranges else predicate
    )
