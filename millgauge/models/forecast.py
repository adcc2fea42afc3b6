"""Weekly OEE forecasts for each machine."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import clamp, safe_divide
from millgauge.functions.calendar import week_start
from millgauge.functions.measures import mean_measure
from millgauge.jobs import job
from millgauge.operators.runs import machine_history
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source

FORECAST_START_DATE = date(2024, 6, 3)

# Candidate half-lives for the backtest, in weeks. Ties go to the earliest entry.
HALF_LIVES = (6.0, 1.0, 2.0, 4.0, 10.0, 20.0)
N_BACKTESTS = 6


def _smoothed_oee(origin: Column, half_life: Column) -> Column:
    """Average OEE over the ``weeks`` before ``origin``; weights halve every ``half_life`` weeks."""
    history = F.filter("weeks", lambda week: week["number"] < origin)

    def add_week(acc: Column, week: Column) -> Column:
        decay = F.pow(0.5, (week["number"] - acc["number"]) / half_life)
        return F.struct(
            week["number"].alias("number"),
            (acc["summed"] * decay + week["n_runs"] * week["oee"]).alias("summed"),
            (acc["weight"] * decay + week["n_runs"]).alias("weight"),
        )

    initial = F.struct(
        F.col("weeks")[0]["number"].alias("number"),
        F.lit(0.0).alias("summed"),
        F.lit(0.0).alias("weight"),
    )
    return F.aggregate(
        history,
        initial,
        add_week,
        lambda acc: safe_divide(acc["summed"], acc["weight"]),
    )


def _weeks_from(origin: Column, n_weeks: int) -> Column:
    return F.filter(
        "weeks", lambda week: (week["number"] - origin).between(0, n_weeks - 1)
    )


def select_best_half_life(series: DataFrame, horizon: int) -> float:
    """Return the half-life with the lowest MAE across all machines in backtests before week 0."""
    origins = F.lit([-horizon * i for i in range(1, N_BACKTESTS + 1)])
    backtests = series.withColumn("origin", F.explode(origins)).select(
        F.array(*(_smoothed_oee(F.col("origin"), F.lit(h)) for h in HALF_LIVES)).alias(
            "forecasts"
        ),
        _weeks_from(F.col("origin"), horizon)["oee"].alias("actuals"),
    )
    results = backtests.withColumn("actual", F.explode("actuals"))
    abs_errors = (
        F.abs(F.col("forecasts")[i] - F.col("actual")) for i in range(len(HALF_LIVES))
    )
    mae_scores = [
        round(mae or 0.0, 9) for mae in results.agg(*map(F.avg, abs_errors)).first()
    ]
    return HALF_LIVES[mae_scores.index(min(mae_scores))]


@job
def oee_forecast(
    spark: SparkSession,
    source: Source,
    first_week: date = FORECAST_START_DATE,
    horizon: int = 4,
    min_weeks: int = 8,
) -> DataFrame:
    """Forecast each machine's weekly OEE, starting from the week containing ``first_week``.

    The forecast is an exponentially weighted mean of the machine's earlier weeks, with each week
    also weighted by its run count. The half-life is selected by backtesting on earlier weeks.
    ``actual_oee`` is included where available but is not used in the forecast.
    """
    plant = Plant(spark, source)
    forecast_start = week_start(F.lit(first_week))
    week_offset = F.floor(F.datediff("production_date", forecast_start) / 7).alias(
        "number"
    )
    series = materialize(
        machine_history(plant.runs, plant.machines)
        .groupBy("machine_id", week_offset)
        .agg(mean_measure("oee").alias("oee"), F.count("*").alias("n_runs"))
        .groupBy("machine_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "oee", "n_runs"))).alias(
                "weeks"
            ),
            F.count_if(F.col("number") < 0).alias("n_known"),
        )
        .filter(F.col("n_known") >= min_weeks)
    )
    level = _smoothed_oee(F.lit(0), F.lit(select_best_half_life(series, horizon)))
    return (
        series.withColumn("forecast_oee", clamp(level, 0.0, 1.0))
        .withColumn("ahead", F.explode(F.lit(list(range(horizon)))))
        .select(
            "machine_id",
            F.date_add(forecast_start, F.col("ahead") * 7).alias("week_start"),
            F.get(_weeks_from(F.col("ahead"), 1), 0)["oee"].alias("actual_oee"),
            "forecast_oee",
        )
    )
