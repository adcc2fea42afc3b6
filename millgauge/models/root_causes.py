"""Root cause analysis that attributes a monthly drop in OEE to a few slices of runs.

Each run in the current month contributes its deviation from the previous month's mean, divided by
its month's run count; each run in the previous month does the same with the opposite sign. These
contributions sum exactly to the change in the mean. Summed over a slice, they capture both a
decline within the slice (rate effect) and the growth of an underperforming slice (mix effect).

With thousands of slices, some always look bad by chance. To correct for multiple comparisons, a
slice is reported only if its drop relative to the other runs exceeds what the worst of that many
slices would show by chance.
"""

import math
import operator
from collections.abc import Iterator, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide, total, sum_if
from millgauge.functions.calendar import month_start, year_month
from millgauge.functions.measures import mean_measure
from millgauge.jobs import job
from millgauge.operators.grouping import split_for_grouping
from millgauge.operators.joins import lookup, semi_join
from millgauge.operators.rows import drop_null_rows, union_by_name
from millgauge.operators.runs import get_scored_runs
from millgauge.operators.stops import get_top_downtime_reasons
from millgauge.sources.folders import materialize
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source

DIMENSIONS = ("machine_id", "product_id", "operator_id", "shift_id", "reason_id")

# The leading dimensions, whose cardinality grows with the size of the plant.
_GROWING = DIMENSIONS[:3]

CAUSE_COLUMNS = {
    "year_month": "string",
    "plant_change": "double",
    "cause_rank": "bigint",
    **dict.fromkeys(DIMENSIONS, "string"),
    "description": "string",
    "n_runs_before": "bigint",
    "n_runs": "bigint",
    "mean_oee_before": "double",
    "mean_oee": "double",
    "contribution": "double",
    "rate_effect": "double",
    "mix_effect": "double",
    "kind": "string",
    "share_of_fall": "double",
    "evidence": "double",
}


def _find_significant_drop(runs: DataFrame, month: str | None) -> Row | None:
    """Return stats for the OEE drop in ``month`` (default: the most significant drop), or None."""
    monthly_stats = runs.groupBy(month_start("production_date").alias("month")).agg(
        F.count("*").alias("n_runs"),
        mean_measure("oee").alias("mean"),
        F.var_pop("oee").alias("noise"),
    )
    previous_stats = monthly_stats.selectExpr(
        "add_months(month, 1) month",
        "n_runs n_before",
        "mean before",
        "noise noise_before",
    )
    changes = monthly_stats.join(previous_stats, "month").withColumn(
        "change", F.col("mean") - F.col("before")
    )
    drops = changes.filter(F.col("change") < 0)
    if month:
        drops = drops.filter(F.col("month") == date.fromisoformat(f"{month}-01"))
    error_scale = F.sqrt(1 / F.col("n_runs") + 1 / F.col("n_before"))
    return drops.orderBy(F.col("change") / error_scale, "month").first()


def _compute_contributions(
    runs: DataFrame, stops: DataFrame, oee_drop: Row
) -> DataFrame:
    """Return both months' runs with their top downtime reason, ``contribution`` and ``score``.

    The score is bounded between -1 and 1, much like a rank, which makes it robust to outliers.
    """
    run_date = F.col("production_date")
    start_date = F.lit(oee_drop.month)
    period_runs = runs.filter(
        run_date.between(F.add_months(start_date, -1), F.last_day(start_date))
    )
    reasons = get_top_downtime_reasons(semi_join(stops, period_runs, "run_id"))
    reasons = reasons.withColumnRenamed("top_reason_id", "reason_id")
    is_before = run_date < start_date
    weight = F.when(is_before, -1 / oee_drop.n_before).otherwise(1 / oee_drop.n_runs)
    pooled_std = math.sqrt((oee_drop.noise + oee_drop.noise_before) / 2) or 1.0
    return lookup(period_runs, reasons, "run_id").select(
        *DIMENSIONS,
        "oee",
        is_before.alias("is_before"),
        ((F.col("oee") - oee_drop.before) * weight).alias("contribution"),
        F.tanh((F.col("oee") - oee_drop.before) / pooled_std).alias("score"),
    )


def _slice_z_score(runs: DataFrame) -> Column | None:
    """Build an aggregate expression for the z-score of a slice's drop relative to all ``runs``.

    Return None if either month has no runs or the scores vary in neither month.
    """
    agg_exprs = ("count(*) AS n", "avg(score) AS mean", "var_pop(score) AS noise")
    monthly_stats = runs.groupBy("is_before").agg(*map(F.expr, agg_exprs)).collect()
    if len(monthly_stats) < 2 or max(month.noise for month in monthly_stats) < 1e-12:
        return None
    pooled_variance = sum(month.n * month.noise for month in monthly_stats) / sum(
        month.n for month in monthly_stats
    )
    relative_drop = variance = F.lit(0.0)
    for month in monthly_stats:
        in_month = F.col("is_before") == month.is_before
        share = F.count_if(in_month) / month.n
        deviation = sum_if(in_month, F.col("score") - month.mean) / month.n
        relative_drop += deviation if month.is_before else -deviation
        variance += pooled_variance * share * (1 - share) / month.n
    return F.round(safe_divide(relative_drop, F.sqrt(variance)), 9)


def _aggregate_slices(runs: DataFrame, *aggregates: Column) -> Iterator[DataFrame]:
    """Yield ``aggregates`` for every slice, with nulls in its ``n_open`` unconstrained dimensions.

    Slices far outnumber runs, so the runs are shuffled by a slice's first constrained dimension,
    and the slices are then generated and aggregated within each partition.
    """
    for index, first_dim in enumerate(DIMENSIONS):
        remaining_dims = DIMENSIONS[index + 1 :]
        non_null_runs = drop_null_rows(runs, first_dim)
        n_subsets = 2 ** len(remaining_dims)
        slice_cols = dict.fromkeys(DIMENSIONS[:index], F.lit(None).cast("string"))
        for bit, name in enumerate(remaining_dims):
            slice_cols[name] = F.expr(f"if(getbit(choice, {bit}) = 1, {name}, NULL)")
        slice_cols["n_open"] = len(DIMENSIONS) - 1 - F.bit_count("choice")
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in DIMENSIONS)
        for part in (
            split_for_grouping(non_null_runs, [first_dim], n_subsets)
            if first_dim in _GROWING
            else [non_null_runs]
        ):
            exploded = part.withColumn(
                "choice", F.expr(f"explode(sequence(0, {n_subsets - 1}))")
            )
            slice_rows = exploded.withColumns(slice_cols).filter(
                f"n_open = {null_count_sql}"
            )
            yield slice_rows.groupBy(*DIMENSIONS, "n_open").agg(*aggregates)


def _find_most_significant_slice(
    runs: DataFrame, false_alarm_rate: float
) -> Row | None:
    """Return the z-score (``evidence``) and dimension values of the top significant slice, if any.

    Slices that constrain more dimensions are more numerous, so their critical value is higher.
    """
    if (z_score := _slice_z_score(runs)) is None:
        return None
    n_depths = len(DIMENSIONS)
    contribution = F.sum("contribution").alias("contribution")
    slices = drop_null_rows(
        union_by_name(_aggregate_slices(runs, z_score.alias("evidence"), contribution)),
        "evidence",
    )
    # Slices below the lowest possible critical value are only counted, to avoid sorting them.
    exceeds_threshold = F.col("evidence") > _critical_z_score(
        n_depths, false_alarm_rate
    )
    is_candidate = (F.col("contribution") < 0) & exceeds_threshold
    candidate = F.when(is_candidate, F.struct("evidence", "n_open", *DIMENSIONS)).alias(
        "suspect"
    )
    slice_counts = slices.groupBy("n_open", candidate).count()
    by_depth = slice_counts.groupBy("n_open").agg(F.sum("count"), F.max("suspect"))
    significant_slices = (
        top_slice
        for _, n_slices, top_slice in by_depth.collect()
        if top_slice
        and top_slice.evidence
        > _critical_z_score(n_slices * n_depths, false_alarm_rate)
    )
    return max(
        significant_slices, key=lambda row: (row.evidence, row.n_open), default=None
    )


def _critical_z_score(n_tests: int, false_alarm_rate: float) -> float:
    """Return a z-score threshold that caps the family-wise error rate at ``false_alarm_rate``."""
    return math.sqrt(2 * math.log(n_tests / false_alarm_rate))


def _matches_slice(values: Mapping[str, str]) -> Column:
    return reduce(
        operator.and_, (F.col(name).eqNullSafe(value) for name, value in values.items())
    )


def _slice_label(**values: str | float | None) -> Column:
    fields = ("cause_rank", "evidence", *DIMENSIONS)
    return F.struct(
        *(F.lit(values.get(x)).cast(CAUSE_COLUMNS[x]).alias(x) for x in fields)
    )


def _with_description(causes: DataFrame, plant: Plant) -> DataFrame:
    dim_tables = (
        plant.machines,
        plant.products,
        plant.operators,
        plant.shifts,
        plant.reasons,
    )
    for dim_table in dim_tables:
        key, name_col = dim_table.columns[:2]
        causes = causes.join(
            dim_table.groupBy(key).agg(F.min(name_col).alias(f"{key}_name")),
            key,
            "left",
        )
    labels = (F.coalesce(F.nullif(f"{key}_name", F.lit("")), key) for key in DIMENSIONS)
    description = F.when(F.isnull("cause_rank"), "All other runs")
    return causes.withColumn(
        "description", description.otherwise(F.concat_ws(" / ", *labels))
    )


@job
def oee_drop_root_causes(
    spark: SparkSession,
    source: Source,
    month: str | None = None,
    max_causes: int = 5,
    false_alarm_rate: float = 0.05,
) -> DataFrame:
    """Attribute a monthly drop in OEE to the few slices of runs that explain it.

    ``month`` (``yyyy-MM``) defaults to the most significant drop; a month without a drop returns
    no rows. A slice constrains any of machine, product, operator, shift and the run's top downtime
    reason, and is null in the other dimensions. Slices are selected greedily, removing each one's
    runs before the next search, so no run is counted twice. A final unranked row covers all
    remaining runs, so the shares sum to 1.

    ``rate_effect`` is the impact of the slice's own OEE declining. ``mix_effect`` is the impact of
    a low-OEE slice growing or a high-OEE slice shrinking. ``kind`` names the larger loss. Pure
    noise yields a false positive in at most about ``false_alarm_rate`` of all months, and a drop
    that affects all runs equally yields no cause.
    """
    plant = Plant(spark, source)
    runs = get_scored_runs(
        drop_null_rows(plant.runs, "production_date"), plant.machines
    )
    if not (oee_drop := _find_significant_drop(runs, month)):
        return create_literal_df(spark, CAUSE_COLUMNS)

    contributions = unexplained = materialize(
        _compute_contributions(runs, plant.stops, oee_drop)
    )
    labels = []
    while len(labels) < max_causes and (
        top_slice := _find_most_significant_slice(unexplained, false_alarm_rate)
    ):
        in_slice = _matches_slice(
            {
                name: top_slice[name]
                for name in DIMENSIONS
                if top_slice[name] is not None
            }
        )
        labels.append(
            F.when(
                in_slice, _slice_label(cause_rank=len(labels) + 1, **top_slice.asDict())
            )
        )
        unexplained = unexplained.filter(~in_slice)

    is_before = F.col("is_before")
    cause_stats = contributions.groupBy(
        F.coalesce(*labels, _slice_label()).alias("cause")
    ).agg(
        year_month(F.lit(oee_drop.month)).alias("year_month"),
        F.lit(oee_drop.change).alias("plant_change"),
        F.count_if(is_before).alias("n_runs_before"),
        F.count_if(~is_before).alias("n_runs"),
        mean_measure("if(is_before, oee, NULL)").alias("mean_oee_before"),
        mean_measure("if(is_before, NULL, oee)").alias("mean_oee"),
        total("contribution").alias("contribution"),
        (total("contribution") / oee_drop.change).alias("share_of_fall"),
    )
    oee_change = F.coalesce(F.col("mean_oee") - F.col("mean_oee_before"), F.lit(0.0))
    causes = materialize(
        cause_stats.select("*", "cause.*")
        .withColumn("rate_effect", oee_change * F.col("n_runs") / oee_drop.n_runs)
        .withColumn("mix_effect", F.col("contribution") - F.col("rate_effect"))
        .withColumn("kind", F.expr("if(rate_effect <= mix_effect, 'rate', 'mix')"))
    )
    result = _with_description(causes, plant).select(*CAUSE_COLUMNS)
    return result.orderBy(F.asc_nulls_last("cause_rank"))
