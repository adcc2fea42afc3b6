"""A pre-aggregated cube that serves the dashboard's common filters without scanning the runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.calendar import month_start, year_month
from millgauge.functions.measures import (
    BASIS_POINTS_PER_UNIT,
    mean_from_basis_points,
    oee_partial_aggregates,
)
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.rows import label_rows, union_by_name
from millgauge.operators.runs import measured_runs
from millgauge.reports.selections import Selection, all_of
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MARTS, Warehouse

_LABEL_COLUMNS = ("production_line", "shift_id", "product_category")
_COUNT_COLUMNS = ("n_runs", "n_scored", "total_count", "good_count")

DIMENSIONS = (*_LABEL_COLUMNS, "year_month")
CUBE_COLUMNS = {
    "rollup_mask": "bigint",
    **dict.fromkeys(DIMENSIONS, "string"),
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "mean_oee": "double",
}

# The bookmarks on the dashboard's drill-down page.
SAVED_DRILLDOWNS = {
    "all": Selection(),
    "late_quarter": Selection(
        shift_id=["SB", "SC"], year_month=["2024-01", "2024-02", "2024-03"]
    ),
    "pooled_categories": Selection(
        production_line="Setor Comum", product_category=["Tubos", "Vedações"]
    ),
}


def build_summary_cube(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate output and OEE for every grouping set of line, shift, product category and month.

    ``runs`` must include the OEE measures. ``rollup_mask`` adds 8, 4, 2 and 1 for a rolled-up line,
    shift, category and month, which distinguishes a subtotal from a null dimension value. All
    sixteen grouping sets are rolled up from the finest grain, so the runs are aggregated once.
    """
    base_aggregates = (
        lookup(runs, products, "product_id")
        .groupBy(*_LABEL_COLUMNS, month_start("production_date").alias("month"))
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("total_count").alias("total_count"),
            F.sum("good_count").alias("good_count"),
            *oee_partial_aggregates(),
        )
        .withColumn("year_month", year_month("month"))
    )
    cube = base_aggregates.cube(*_LABEL_COLUMNS, "year_month").agg(
        F.grouping_id().cast("bigint").alias("rollup_mask"),
        *(total(name).alias(name) for name in _COUNT_COLUMNS),
        mean_from_basis_points(F.sum("oee_points"), F.sum("n_scored")).alias(
            "mean_oee"
        ),
    )
    return cube.select(*CUBE_COLUMNS)


def drill_down(cube: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Return each selection's total and its breakdown by each ``dimension``.

    Only the output of :func:`build_summary_cube` is read. Each result is aggregated from the
    coarsest grouping set that contains the required dimensions.
    """
    for candidate in selections.values():
        if (
            candidate.first_date
            or candidate.last_date
            or candidate.values.keys() - set(DIMENSIONS)
        ):
            raise ValueError(
                f"The summary can only be filtered by {', '.join(DIMENSIONS)}."
            )
    selections_df = create_literal_df(
        cube.sparkSession, {"selection": "string"}, [(x,) for x in selections]
    )
    dfs = [selections_df.withColumn("dimension", F.lit("total"))]
    for dimension in ("total", *DIMENSIONS):
        conditions = {}
        for name, selection in selections.items():
            required_dims = {dimension, *selection.values}
            mask = sum(
                8 >> bit
                for bit, dim in enumerate(DIMENSIONS)
                if dim not in required_dims
            )
            matches_selection = all_of(selection.filters(DIMENSIONS))
            conditions[name] = matches_selection & (F.col("rollup_mask") == mask)
        member = (
            F.col(dimension) if dimension in DIMENSIONS else F.lit(None).cast("string")
        )
        labelled = label_rows(cube, "selection", conditions)
        dfs.append(
            labelled.withColumns({"dimension": F.lit(dimension), "member": member})
        )
    total_oee_points = F.sum(
        F.rint(F.col("mean_oee") * F.col("n_scored") * BASIS_POINTS_PER_UNIT).cast(
            "bigint"
        )
    )
    return (
        union_by_name(dfs)
        .groupBy("selection", "dimension", "member")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_runs", "total_count", "good_count")
            ),
            mean_from_basis_points(total_oee_points, F.sum("n_scored")).alias(
                "mean_oee"
            ),
        )
    )


@job
def oee_cube(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the OEE and output cube over line, shift, category and month."""
    plant = Plant(spark, source)
    cube = build_summary_cube(measured_runs(plant.runs, plant.machines), plant.products)
    return (warehouse or Warehouse.scratch(spark)).store(MARTS, "oee_cube", cube)


@job
def cube_drilldown(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Filter the stored cube and drill down by line, shift, category and month.

    If ``warehouse`` already contains ``oee_cube``, no other table is read.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.has_complete(MARTS, ["oee_cube"]):
        oee_cube(spark, source, warehouse)
    (cube,) = warehouse.read_complete(MARTS, {"oee_cube": CUBE_COLUMNS}).values()
    return drill_down(cube, selections or SAVED_DRILLDOWNS)
