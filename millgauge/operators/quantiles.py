"""Exact order statistics per group, without holding a group's values in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.operators.ordering import Ordering


def compute_cumulative_counts(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Return cumulative counts per group and distinct value of the ordering's sort columns.

    ``n_up_to`` counts the group's rows at or below the value; ``n_values`` counts all its rows.
    """
    counts_df = df.groupBy(*ordering.keys, *ordering.order).agg(
        F.count("*").alias("n_equal")
    )
    return ordering.with_running_total(
        counts_df, "n_equal", "n_up_to", whole="n_values"
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`compute_cumulative_counts` to the lowest value covering ``percent`` of rows."""
    return F.min(
        F.when(F.col("n_up_to") * 100 >= F.col("n_values") * percent, F.col(value_col))
    )


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`compute_cumulative_counts` to a linearly interpolated percentile."""
    position = (F.col("n_values") - 1) * percent
    lower = F.min(F.when(F.col("n_up_to") * 100 > position, F.col(value_col)))
    upper = F.min(F.when((F.col("n_up_to") - 1) * 100 >= position, F.col(value_col)))
    return lower + (upper - lower) * (F.max(position % 100) / 100)
