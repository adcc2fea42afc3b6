"""Scrap rate prediction for planned runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import clamp, safe_divide
from millgauge.functions.measures import has_scrap_rate
from millgauge.jobs import job
from millgauge.models import TRAIN_CUTOFF_DATE
from millgauge.operators.effects import fit_effects, with_summed_effects
from millgauge.operators.joins import lookup
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MODELS, Warehouse

# The product category is the fallback for products not seen in training.
FACTORS = ("machine_id", "product_id", "product_category", "operator_id", "shift_id")

# Added to the rate before the log transform, to avoid log(0) for runs without scrap.
RATE_OFFSET = 0.005
PENALTY = 5.0


def train_scrap_model(runs: DataFrame) -> DataFrame:
    """Fit the effects of :data:`FACTORS` on the log of ``actual_rate``.

    The log transform makes effects such as product and operator multiplicative, and keeps a few
    outlier batches from inflating the predictions for typical runs.
    """
    train_df = runs.withColumn("log_rate", F.log(F.col("actual_rate") + RATE_OFFSET))
    return fit_effects(train_df, FACTORS, "log_rate", PENALTY)


def with_predicted_rate(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add each run's typical scrap rate as ``predicted_rate``; 0 if there was no training data."""
    scored = with_summed_effects(runs, model, FACTORS, "log_rate")
    rate = F.coalesce(F.exp("log_rate") - RATE_OFFSET, F.lit(0.0))
    return scored.select(*runs.columns, clamp(rate, 0.0, 1.0).alias("predicted_rate"))


@job
def scrap_rate_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train on earlier runs and predict the scrap rate of later runs, for material planning."""
    warehouse = warehouse or Warehouse.scratch(spark)
    plant = Plant(spark, source)
    categories = plant.products.select("product_id", "product_category")
    runs = lookup(plant.runs.filter(has_scrap_rate()), categories, "product_id")
    labelled = runs.withColumn("actual_rate", safe_divide("scrap_count", "total_count"))
    is_before_cutoff = F.col("production_date") < train_before
    model = warehouse.store(
        MODELS, "scrap_effects", train_scrap_model(labelled.filter(is_before_cutoff))
    )
    return with_predicted_rate(labelled.filter(~is_before_cutoff), model).select(
        "run_id", "production_date", "machine_id", "actual_rate", "predicted_rate"
    )
