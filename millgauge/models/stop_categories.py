"""Classification of stops with a missing or invalid reason as planned or unplanned."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.categories import is_planned, is_unplanned
from millgauge.jobs import job
from millgauge.models import TRAIN_CUTOFF_DATE
from millgauge.operators.effects import OVERALL, with_summed_effects
from millgauge.operators.joins import lookup, with_global_aggregates
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.stops import categorized_stops
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MODELS, Warehouse

FEATURES = ("duration_band", "machine_id", "place_in_run")

BANDS_PER_DOUBLING = 4
# Pseudo-count added to every feature value, which smooths rare values towards the plant-wide rate.
PRIOR_STOPS = 20


def build_stop_features(stops: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return every stop with its :data:`FEATURES` and ``is_unplanned`` label (null if unknown)."""
    run_bounds = materialize(
        drop_null_rows(stops, "run_id")
        .groupBy("run_id")
        .agg(F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id"))
    )
    is_first, is_last = (
        F.col("event_id") == F.col(bound) for bound in ("first_id", "last_id")
    )
    position = (
        F.when(is_first & is_last, "only")
        .when(is_first, "first")
        .when(is_last, "last")
        .when(~is_first, "between")
    )
    duration_band = F.floor(F.log2("duration_min") * BANDS_PER_DOUBLING).cast("string")
    return lookup(categorized_stops(stops, reasons), run_bounds, "run_id").select(
        "event_id",
        "production_date",
        "duration_min",
        "machine_id",
        duration_band.alias("duration_band"),
        position.alias("place_in_run"),
        F.when(is_unplanned(), True).when(is_planned(), False).alias("is_unplanned"),
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def train_category_model(labelled: DataFrame) -> DataFrame:
    """Fit naive Bayes: the prior log odds of ``is_unplanned`` plus an effect per feature value."""
    counts = materialize(
        labelled.groupBy(*FEATURES)
        .agg(
            F.count("*").alias("n_stops"),
            F.count_if("is_unplanned").alias("n_unplanned"),
        )
        .withColumn(OVERALL, F.lit(""))
        .unpivot(["n_stops", "n_unplanned"], [OVERALL, *FEATURES], "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.sum("n_stops").alias("n_stops"), F.sum("n_unplanned").alias("n_unplanned")
        )
    )
    is_overall = F.col("factor") == OVERALL
    prior = F.col("usual")
    plant_rate = (F.sum("n_unplanned") + 1) / (F.sum("n_stops") + 2)
    smoothed_rate = (F.col("n_unplanned") + PRIOR_STOPS * prior) / (
        F.col("n_stops") + PRIOR_STOPS
    )
    effect = F.when(is_overall, _log_odds(prior)).otherwise(
        _log_odds(smoothed_rate) - _log_odds(prior)
    )
    levels = with_global_aggregates(
        drop_null_rows(counts, "level"), counts.filter(is_overall), usual=plant_rate
    )
    return levels.select("factor", "level", "n_stops", effect.alias("effect"))


def with_unplanned_probability(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_unplanned`` to the :func:`build_stop_features` output; 0.5 if the model is empty."""
    scored = with_summed_effects(features, model, FEATURES, "log_odds")
    probability = 1 / (1 + F.exp(-F.coalesce("log_odds", F.lit(0.0))))
    return scored.select(*features.columns, probability.alias("p_unplanned"))


@job
def stop_category_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train a classifier and predict whether stops without a valid category were unplanned.

    The features are a stop's duration, machine and position in its run, never its reason. Stops on
    or after ``train_before`` are scored even if they are labelled, so the model can be evaluated.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    plant = Plant(spark, source)
    stops = build_stop_features(plant.stops, plant.reasons)
    is_labelled = F.isnotnull("is_unplanned")
    is_before_cutoff = F.col("production_date") < train_before
    trained = train_category_model(stops.filter(is_labelled & is_before_cutoff))
    model = warehouse.store(MODELS, "stop_category_effects", trained)
    scored = with_unplanned_probability(
        stops.filter(~is_labelled | ~is_before_cutoff), model
    )
    return scored.select("event_id", "duration_min", "is_unplanned", "p_unplanned")
