"""Breakdown prediction: time-between-failure distributions and risk per scheduled day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import array_sum, total
from millgauge.functions.categories import is_breakdown, is_service, is_unplanned
from millgauge.jobs import job
from millgauge.models import TRAIN_CUTOFF_DATE
from millgauge.operators.joins import semi_join
from millgauge.operators.rows import drop_null_rows, union_by_name
from millgauge.operators.stops import breakdown_gaps, categorized_stops
from millgauge.sources.folders import materialize
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import MODELS, Warehouse

RISK_MODEL = "breakdown_risk"

SHIFT_MINUTES = 480
RECENT_DAYS = 28
# The wear feature saturates at 1 this many days after a service. With no prior service it is 0.5.
WORN_AFTER_DAYS = 60

FEATURES = (
    "load",
    "breakdown_rate",
    "recent_breakdown_rate",
    "recent_stop_rate",
    "wear",
)


def fit_weibull(gaps: DataFrame, min_gaps: int) -> DataFrame:
    """Fit the maximum-likelihood ``shape`` and ``scale_days`` to each machine's ``gap_days``.

    The log-likelihood gradient decreases monotonically in the shape, so bisection in log space
    finds its root without an initial guess. Gaps are normalized by the maximum gap, which keeps all
    powers between 0 and 1.
    """
    gap_counts = gaps.groupBy("machine_id", "gap_days").agg(F.count("*").alias("n"))
    machine_stats = gap_counts.groupBy("machine_id").agg(
        F.sum("n").alias("n_gaps"),
        F.max("gap_days").alias("longest"),
        (F.sum(F.col("n") * F.log("gap_days")) / F.sum("n")).alias("mean_log"),
        F.sort_array(F.collect_list(F.struct("gap_days", "n"))).alias("gaps"),
    )

    def mean_power(shape: Column, log_weighted: bool = False) -> Column:
        def compute_term(gap: Column) -> Column:
            power = gap["n"] * F.pow(gap["gap_days"] / F.col("longest"), shape)
            return power * F.log(gap["gap_days"]) if log_weighted else power

        return array_sum(F.transform("gaps", compute_term)) / F.col("n_gaps")

    def update_log_shape(log_shape: Column, step_size: Column) -> Column:
        shape = F.exp(log_shape)
        gradient = (
            1 / shape + F.col("mean_log") - mean_power(shape, True) / mean_power(shape)
        )
        return log_shape + F.signum(gradient) * step_size

    step_sizes = F.lit([2.0**exponent for exponent in range(4, -36, -1)])
    shape = F.col("shape")
    return (
        machine_stats.filter((F.col("n_gaps") >= min_gaps) & (F.size("gaps") > 1))
        .withColumn(
            "shape", F.exp(F.aggregate(step_sizes, F.lit(0.0), update_log_shape))
        )
        .withColumn(
            "scale_days", F.col("longest") * F.pow(mean_power(shape), 1 / shape)
        )
        .select("machine_id", "n_gaps", "shape", "scale_days")
    )


@job
def failure_weibull_fit(
    spark: SparkSession, source: Source, min_gaps: int = 10
) -> DataFrame:
    """Fit a Weibull distribution to each machine's days between breakdowns.

    A ``shape`` above 1 indicates wear-out, which earlier service can prevent. A value below 1
    indicates early failures after ineffective repairs. Machines whose gaps are all equal are
    omitted.
    """
    plant = Plant(spark, source)
    gaps = drop_null_rows(breakdown_gaps(plant.stops, plant.reasons), "gap_days")
    return fit_weibull(gaps, min_gaps).join(plant.machines, "machine_id", "left_semi")


def build_daily_features(plant: Plant) -> DataFrame:
    """Build features and the ``had_breakdown`` label for each day a known machine has a run.

    To avoid target leakage, planned time is the only feature input from the current day. All others
    come from strictly earlier dates.
    """
    key_cols = ("machine_id", "production_date")
    stops = categorized_stops(plant.stops, plant.reasons).filter(
        is_unplanned() | is_service()
    )
    events = union_by_name([plant.runs.withColumn("is_run", F.lit(True)), stops])
    machine_days = (
        drop_null_rows(events, *key_cols)
        .groupBy(*key_cols)
        .agg(
            F.bool_or("is_run").alias("has_run"),
            (total(F.greatest("planned_time_min", F.lit(0))) / SHIFT_MINUTES).alias(
                "shifts"
            ),
            F.count_if(is_breakdown()).alias("n_breakdowns"),
            F.count_if(is_unplanned()).alias("n_stops"),
            F.max(F.when(is_service(), F.col("production_date"))).alias("serviced_on"),
        )
    )
    machine_window = Window.partitionBy("machine_id").orderBy(
        F.unix_date("production_date")
    )
    history_window = machine_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = machine_window.rangeBetween(-RECENT_DAYS, -1)

    def log_rate(count_col: str, window: WindowSpec) -> Column:
        """Return the log of events per shift, smoothed with a prior of one event in four shifts."""
        n_events = F.coalesce(F.sum(count_col).over(window), F.lit(0))
        n_shifts = F.coalesce(F.sum("shifts").over(window), F.lit(0))
        return F.log((n_events + 1) / (n_shifts + 4))

    raw_wear = (
        F.datediff("production_date", F.max("serviced_on").over(history_window))
        / WORN_AFTER_DAYS
    )
    daily_features = machine_days.withColumns(
        {
            "had_breakdown": F.col("n_breakdowns") > 0,
            "load": F.log(F.col("shifts") + 0.1),
            "breakdown_rate": log_rate("n_breakdowns", history_window),
            "recent_breakdown_rate": log_rate("n_breakdowns", recent_window),
            "recent_stop_rate": log_rate("n_stops", recent_window),
            "wear": F.least(F.coalesce(raw_wear, F.lit(0.5)), F.lit(1.0)),
        }
    )
    scheduled_days = semi_join(
        daily_features.filter("has_run"), plant.machines, "machine_id"
    )
    return scheduled_days.select(*key_cols, "had_breakdown", *FEATURES)


def _with_feature_vector(daily_features: DataFrame) -> DataFrame:
    return daily_features.withColumn("features", array_to_vector(F.array(*FEATURES)))


def train_risk_model(daily_features: DataFrame, warehouse: Warehouse) -> None:
    """Fit a logistic regression on :func:`build_daily_features` and save it to ``warehouse``."""
    # Laplace smoothing: one all-zero example per class keeps the fit finite if a class is absent.
    pseudo_examples = create_literal_df(
        daily_features.sparkSession, {"had_breakdown": "boolean"}, [(True,), (False,)]
    )
    examples = _with_feature_vector(
        union_by_name([daily_features, pseudo_examples]).fillna(0.0, FEATURES)
    )
    labelled = examples.withColumn("label", F.col("had_breakdown").cast("double"))
    model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5).fit(
        labelled
    )
    model.write().overwrite().save(warehouse.folder(MODELS, RISK_MODEL))


def with_breakdown_risk(daily_features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each day's breakdown probability as ``risk``, using the model saved in ``warehouse``."""
    model = LogisticRegressionModel.load(warehouse.folder(MODELS, RISK_MODEL))
    predictions = model.transform(_with_feature_vector(daily_features))
    return predictions.select(
        *daily_features.columns, vector_to_array("probability")[1].alias("risk")
    )


@job
def breakdown_risk(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train on scheduled machine-days before ``train_before`` and predict risk for the rest."""
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_features = materialize(build_daily_features(Plant(spark, source)))
    is_train = F.col("production_date") < train_before
    train_risk_model(daily_features.filter(is_train), warehouse)
    return with_breakdown_risk(daily_features.filter(~is_train), warehouse).drop(
        *FEATURES
    )
