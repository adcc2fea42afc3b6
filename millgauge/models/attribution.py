"""Attribute the plant's OEE to individual factors while controlling for the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.jobs import job
from millgauge.operators.effects import OVERALL, fit_effects
from millgauge.operators.joins import with_global_aggregates
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import get_scored_runs
from millgauge.sources.plant import Plant, Source

FACTORS = ("machine_id", "product_id", "operator_id", "shift_id")


@job
def oee_adjusted_effects(
    spark: SparkSession, source: Source, penalty: float = 50.0
) -> DataFrame:
    """Estimate the separate effects of machine, product, operator and shift on OEE.

    Raw means are confounded: an operator assigned to an old machine looks worse. ``adjusted_oee``
    is the plant mean plus the level's effect in a ridge regression on all four factors.
    """
    plant = Plant(spark, source)
    runs = get_scored_runs(drop_null_rows(plant.runs, *FACTORS), plant.machines)
    model = fit_effects(runs, FACTORS, "oee", penalty)
    is_overall = F.col("factor") == OVERALL
    levels = with_global_aggregates(
        model.filter(~is_overall), model.filter(is_overall), mean=F.sum("effect")
    )
    return levels.select(
        "factor",
        F.col("level").alias("level_id"),
        F.col("n_rows").alias("n_runs"),
        (F.col("mean") + F.col("effect")).alias("adjusted_oee"),
    )
