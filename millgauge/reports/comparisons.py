"""Operator performance against peers, and OEE variance decomposition by factor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide
from millgauge.functions.calendar import month_number
from millgauge.functions.measures import (
    mean_from_basis_points,
    oee_partial_aggregates,
    points,
)
from millgauge.jobs import job
from millgauge.operators.joins import with_group_aggregates
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import get_scored_runs
from millgauge.sources.folders import materialize
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source

FACTORS = ("machine_id", "shift_id", "product_id", "operator_id", "year_month")


@job
def operator_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each operator's OEE with peers who made the same product on the same machine.

    An ``oee_index`` above 1 means the operator outperforms their peers. The peer mean is derived by
    subtracting the operator's runs from the machine and product totals, which avoids a self-join
    of the runs.
    """
    plant = Plant(spark, source)
    peer_keys = ("machine_id", "product_id")
    runs = get_scored_runs(
        drop_null_rows(plant.runs, *peer_keys, "operator_id"), plant.machines
    )
    operator_totals = runs.groupBy(*peer_keys, "operator_id").agg(
        *oee_partial_aggregates()
    )
    with_group_totals = with_group_aggregates(
        operator_totals,
        peer_keys,
        all_points=F.sum("oee_points"),
        n_all=F.sum("n_scored"),
    )

    n_operator_runs = F.col("n_scored")
    n_peer_runs = F.col("n_all") - F.col("n_scored")
    peer_oee = mean_from_basis_points(
        F.col("all_points") - F.col("oee_points"), n_peer_runs
    )
    scorecards = (
        with_group_totals.filter(n_peer_runs > 0)
        .groupBy("operator_id")
        .agg(
            F.sum(n_operator_runs).alias("n_runs"),
            mean_from_basis_points(F.sum("oee_points"), F.sum(n_operator_runs)).alias(
                "mean_oee"
            ),
            (F.sum(peer_oee * n_operator_runs) / F.sum(n_operator_runs)).alias(
                "peer_oee"
            ),
        )
    )
    operator_names = plant.operators.groupBy("operator_id").agg(
        F.min("operator_name").alias("name")
    )
    return scorecards.join(operator_names, "operator_id", "left").select(
        "operator_id",
        F.col("name").alias("operator_name"),
        "n_runs",
        "mean_oee",
        "peer_oee",
        safe_divide("mean_oee", "peer_oee").alias("oee_index"),
    )


@job
def oee_variance_by_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of OEE variance explained by each factor.

    ``explained_share`` is eta squared: the sum of squares between a factor's levels divided by the
    total sum of squares. It is null if OEE is constant.
    """
    plant = Plant(spark, source)
    runs = get_scored_runs(plant.runs, plant.machines).withColumns(
        {
            "year_month": month_number("production_date").cast("string"),
            "points": points("oee"),
        }
    )
    level_stats = materialize(
        drop_null_rows(runs.unpivot("points", FACTORS, "factor", "level"), "level")
        .groupBy("factor", "level")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("points").alias("points"),
            F.var_pop("points").alias("variance"),
        )
    )
    n_runs = F.col("n_runs")
    with_grand_mean = with_group_aggregates(
        level_stats, "factor", mean=F.sum("points") / F.sum(n_runs)
    )
    ss_between = F.sum(n_runs * (F.col("points") / n_runs - F.col("mean")) ** 2)
    ss_within = F.sum(n_runs * F.col("variance"))
    explained_shares = with_grand_mean.groupBy("factor").agg(
        F.sum(n_runs).alias("n_runs"),
        F.count("*").alias("n_levels"),
        safe_divide(ss_between, ss_between + ss_within).alias("explained_share"),
    )
    factors = create_literal_df(
        spark, {"factor": "string"}, [(factor,) for factor in FACTORS]
    )
    return factors.join(explained_shares, "factor", "left").fillna(
        0, ["n_runs", "n_levels"]
    )
