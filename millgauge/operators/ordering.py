"""Skew-resistant lag, lead, rank and running totals for groups too large for one task.

A window function sends each group to a single task. :class:`Ordering` first samples the rows to
detect skewed groups, and splits those into contiguous slices of their sort order. The window then
runs per slice, and a table with one row per slice supplies the carry-over from the other slices.
Slice boundaries affect only load balancing, never the result. If no group is skewed, the plan
is a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millgauge.operators.rows import union_by_name
from millgauge.settings import SLICE_ROWS
from millgauge.sources.folders import materialize

# Approximate cap on the slice count; beyond it, the slice size grows with the input. This bounds
# the boundary list and the broadcast slice table regardless of data volume.
MAX_SLICES = 8_192
SAMPLES_PER_SLICE = 16

_SLICE, _CARRIED = "_slice", "_carried"

WindowExpression = Callable[[WindowSpec], Column]


def _build_group_key(keys: Sequence[str]) -> Column:
    return F.struct(*keys) if keys else F.lit(0)


def _build_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(
        _build_group_key(keys).alias("group"), F.struct(*order_by).alias("place")
    )


def _with_preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Column | None = None
    n_cuts: int = 0
    is_crowded: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordering":
        """Choose slice boundaries by sampling ``df``, which should be cheap to scan.

        The result can be reused for any DataFrame derived from ``df`` that has these columns.
        """
        unsliced = cls(tuple(keys), tuple(order_by))
        n_rows = df.count()
        rows_per_slice = max(SLICE_ROWS.get(df.sparkSession), n_rows // MAX_SLICES)
        if n_rows <= rows_per_slice:
            return unsliced

        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.select(_build_sort_key(keys, order_by).alias("at")).sample(
            stride / rows_per_slice, seed=1
        )
        row_number = F.row_number().over(Window.partitionBy("group").orderBy("place"))
        split_points_df = (
            sample_df.select("at.*")
            .withColumn("nth", row_number)
            .filter(F.col("nth") % stride == 0)
        )
        # A boundary with a null "place" sorts first in its group and starts the first slice.
        boundaries_df = split_points_df.select(
            "group", F.explode(F.array("place", F.lit(None))).alias("place")
        )
        boundaries = F.sort_array(F.collect_set(F.struct("group", "place")))
        group_hashes = F.collect_set(F.xxhash64("group"))
        boundaries_json, n_boundaries, skewed_hashes = boundaries_df.agg(
            F.to_json(boundaries), F.size(boundaries), group_hashes
        ).first()
        if not n_boundaries:
            return unsliced
        boundaries_literal = F.from_json(
            F.lit(boundaries_json), ArrayType(boundaries_df.schema)
        )
        is_skewed = F.xxhash64(_build_group_key(keys)).isin(skewed_hashes)
        return cls(
            unsliced.keys, unsliced.order, boundaries_literal, n_boundaries, is_skewed
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the group keys, unless a group is skewed.

        A finer-grained aggregation and the window that follows can then share a single shuffle.
        """
        return df if self.n_cuts else df.repartition(*self.keys)

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the previous row's value of ``column``. The sort order must have no ties."""
        return self._with_neighbour(df, column, output_col, F.lag, F.max_by)

    def with_next(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the next row's value of ``column``. The sort order must have no ties."""
        return self._with_neighbour(df, column, output_col, F.lead, F.min_by)

    def with_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's rank in its group: 1 plus the number of rows strictly before it."""
        df, window, carryover = self._carry(
            df,
            F.count("*"),
            lambda summary_window: F.sum(_CARRIED).over(
                _with_preceding_frame(summary_window)
            ),
        )
        rank = F.rank().over(window).cast("bigint") + F.coalesce(carryover, F.lit(0))
        return df.withColumn(output_col, rank).drop(_SLICE, _CARRIED)

    def with_running_total(
        self, df: DataFrame, column: str, output_col: str, whole: str
    ) -> DataFrame:
        """Add the running total of a non-null ``column``, and its group total as ``whole``.

        The sort order must have no ties.
        """

        def sum_across_slices(summary_window: WindowSpec) -> Column:
            sum_expr = F.sum(_CARRIED)
            return F.array(
                sum_expr.over(_with_preceding_frame(summary_window)),
                sum_expr.over(_with_unbounded_frame(summary_window)),
            )

        df, window, carryover = self._carry(df, F.sum(column), sum_across_slices)
        running_total = F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        group_total = F.sum(column).over(_with_unbounded_frame(window))
        if self.n_cuts:
            running_total += F.coalesce(carryover[0], F.lit(0))
            group_total = F.coalesce(carryover[1], group_total)
        return df.withColumns({output_col: running_total, whole: group_total}).drop(
            _SLICE, _CARRIED
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        boundary_value = boundary_agg(column, F.struct(*self.order))
        df, window, carryover = self._carry(
            df, boundary_value, offset_fn(_CARRIED).over
        )
        adjacent_value = offset_fn(column).over(window)
        if self.n_cuts:
            adjacent_value = F.when(
                offset_fn(F.lit(True)).over(window), adjacent_value
            ).otherwise(carryover)
        return df.withColumn(output_col, adjacent_value).drop(_SLICE, _CARRIED)

    def _carry(
        self, df: DataFrame, slice_agg: Column, combine_slices: WindowExpression
    ) -> tuple[DataFrame, WindowSpec, Column]:
        """Return the DataFrame, the window to apply to it, and the carry-over from other slices.

        ``slice_agg`` aggregates one slice; ``combine_slices`` combines these aggregates over a
        window of the group's slices. Only rows in skewed groups are sliced and materialized; the
        rest go directly to the window with a null carry-over.
        """
        if not self.n_cuts:
            return df, Window.partitionBy(*self.keys).orderBy(*self.order), F.lit(None)
        sliced_df = materialize(self._sliced(df.filter(self.is_crowded)))
        summary_df = (
            sliced_df.filter(F.col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(slice_agg.alias(_CARRIED))
        )
        carryover = combine_slices(Window.partitionBy(*self.keys).orderBy(_SLICE))
        carryover_df = F.broadcast(summary_df.select(_SLICE, carryover.alias(_CARRIED)))
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        combined_df = union_by_name(
            [df.filter(~self.is_crowded), sliced_df.join(carryover_df, _SLICE, "left")]
        )
        return combined_df, window, F.col(_CARRIED)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the index of the last boundary at or before each row, if it is in the same group."""
        slice_index = F.col(_SLICE)
        sort_key = _build_sort_key(self.keys, self.order)
        df = df.withColumn(_SLICE, F.lit(-1))
        for bit in reversed(range(self.n_cuts.bit_length())):
            candidate_index = slice_index + (1 << bit)
            is_at_or_before = F.get(self.cuts, candidate_index) <= sort_key
            df = df.withColumn(
                _SLICE, F.when(is_at_or_before, candidate_index).otherwise(slice_index)
            )
        is_same_group = F.get(self.cuts, slice_index)["group"] == _build_group_key(
            self.keys
        )
        return df.withColumn(_SLICE, F.when(is_same_group, slice_index))
