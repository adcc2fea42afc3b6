"""Dashboard panel metrics, for the whole plant or filtered by selections."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.calendar import month_start, year_month
from millgauge.functions.categories import UNPLANNED
from millgauge.functions.measures import MEASURES, mean_measures
from millgauge.jobs import job
from millgauge.operators.rows import union_by_name
from millgauge.plans.build import built
from millgauge.plans.marts import MART_COLUMNS
from millgauge.reports.selections import Selection, cross_filter
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MARTS, Warehouse

# The bookmarks on the dashboard's analysis page.
SAVED_VIEWS = {
    "weekend": Selection(is_weekend=True),
    "march_mondays": Selection(month_name="Março", day_of_week=1),
    "unplanned": Selection(reason_category=UNPLANNED),
    "combined": Selection(
        reason_id=["D201", "D202"],
        year=2024,
        shift_name="Alvorada",
        product_category="Tubos",
    ),
}


def _build_panel_cell(panel: str, item: Column, metric_column: str) -> Column:
    value = F.col(metric_column).cast("double").alias("figure")
    return F.struct(F.lit(panel).alias("panel"), item.alias("item"), value)


def compute_panels(
    runs: DataFrame, stops: DataFrame, selections: list[str]
) -> DataFrame:
    """Compute ``selection``, ``panel``, ``item`` and ``figure`` in one pass over each fact table.

    Both inputs must have a ``selection`` column. Every entry in ``selections`` gets its four KPI
    cards, even if it matches no rows.
    """
    selections_df = create_literal_df(
        runs.sparkSession, {"selection": "string"}, [(x,) for x in selections]
    )
    runs_with_month = runs.withColumns(
        {"month": month_start("production_date"), "is_run": F.lit(True)}
    )
    grouping_sets = [["selection"], ["selection", "machine_id"], ["selection", "month"]]
    grouped = union_by_name([runs_with_month, selections_df]).groupingSets(
        grouping_sets, "selection", "machine_id", "month"
    )
    metrics = grouped.agg(
        (F.grouping("machine_id") == 0).alias("by_machine"),
        (F.grouping("month") == 0).alias("by_month"),
        F.count("is_run").alias("n_runs"),
        F.sum("total_count").alias("volume"),
        *mean_measures(),
    )
    month = year_month("month")
    month_cells = (
        _build_panel_cell("month_oee", month, "mean_oee"),
        _build_panel_cell("month_volume", month, "volume"),
    )
    run_cells = (
        F.when(
            F.col("by_machine"),
            F.array(_build_panel_cell("machine", F.col("machine_id"), "mean_oee")),
        )
        .when(F.col("by_month"), F.array(*month_cells))
        .otherwise(
            F.array(
                *(
                    _build_panel_cell("kpi", F.lit(name), f"mean_{name}")
                    for name in MEASURES
                )
            )
        )
    )
    visible_metrics = metrics.filter("n_runs > 0 OR NOT (by_machine OR by_month)")
    reason_totals = stops.groupBy("selection", "reason_id").agg(
        F.sum("duration_min").alias("minutes")
    )
    pareto_cells = F.array(_build_panel_cell("pareto", F.col("reason_id"), "minutes"))
    run_panels = visible_metrics.select("selection", F.inline(run_cells))
    return run_panels.union(reason_totals.select("selection", F.inline(pareto_cells)))


def compute_filtered_panels(
    marts: Mapping[str, DataFrame], selections: Mapping[str, Selection]
) -> DataFrame:
    """Apply :func:`compute_panels` to each selection, reading only the marts the filters need."""
    facts = marts["fct_production"], marts["fct_downtime"]
    filtered_facts = cross_filter(
        *facts, lambda dimension: marts[f"dim_{dimension}"], selections
    )
    return compute_panels(*filtered_facts, list(selections))


@job
def dashboard_cross_filter(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Compute dashboard panels for selections on any dimension, cross-filtering runs and stops.

    Results are read from the stored marts, which are built only if missing from ``warehouse``.
    """
    marts = built(Plant(spark, source), warehouse).read_complete(MARTS, MART_COLUMNS)
    return compute_filtered_panels(marts, selections or SAVED_VIEWS)
