"""Star schema with production and downtime fact tables and six dimensions.

The marts preserve every source row. Duplicates, null ids and orphan keys are left in so that the
data tests can report them. When several sites share the tables, ``scope`` columns are added to the
join keys so that ids never match across sites.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions import calendar
from millgauge.jobs import job
from millgauge.operators.joins import lookup
from millgauge.operators.runs import measured_runs
from millgauge.operators.stops import aggregate_run_downtime, with_downtime
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import SOURCE_COLUMNS, Columns
from millgauge.sources.warehouse import MARTS, Warehouse

# Column names and types of each mart, in the order in which they are stored and exported.
MART_COLUMNS: dict[str, Columns] = {
    "fct_production": {
        "run_id": "string",
        "production_date": "date",
        "shift_id": "string",
        "machine_id": "string",
        "product_id": "string",
        "operator_id": "string",
        "planned_time_min": "bigint",
        "run_time_min": "bigint",
        "downtime_min": "bigint",
        "planned_downtime_min": "bigint",
        "unplanned_downtime_min": "bigint",
        "total_count": "bigint",
        "good_count": "bigint",
        "scrap_count": "bigint",
        "ideal_cycle_time_sec": "bigint",
        "availability": "double",
        "performance": "double",
        "quality": "double",
        "oee": "double",
    },
    "fct_downtime": {
        "event_id": "string",
        "run_id": "string",
        "machine_id": "string",
        "reason_id": "string",
        "production_date": "date",
        "duration_min": "bigint",
    },
    "dim_machines": SOURCE_COLUMNS["machines"],
    "dim_products": SOURCE_COLUMNS["products"],
    "dim_operators": {**SOURCE_COLUMNS["operators"], "shift_name": "string"},
    "dim_shifts": SOURCE_COLUMNS["shifts"],
    "dim_dates": {
        "date_day": "date",
        "year": "bigint",
        "month": "bigint",
        "day": "bigint",
        "year_month": "string",
        "month_name": "string",
        "day_of_week": "bigint",
        "is_weekend": "boolean",
    },
    "dim_downtime_reasons": SOURCE_COLUMNS["downtime_reasons"],
}


def build_production_fact(
    runs: DataFrame, machines: DataFrame, downtime: DataFrame, *scope: str
) -> DataFrame:
    """Return one row per input run row, with its downtime and OEE measures.

    ``downtime`` has one row per run id, so runs with several stops do not fan out in the join.
    """
    fact = measured_runs(with_downtime(runs, downtime, *scope), machines, *scope)
    return fact.select(*scope, *MART_COLUMNS["fct_production"])


def downtime_fact(stops: DataFrame, *scope: str) -> DataFrame:
    """Select the downtime fact columns, keeping every row of ``stops``."""
    return stops.select(*scope, *MART_COLUMNS["fct_downtime"])


def operator_dimension(
    operators: DataFrame, shifts: DataFrame, *scope: str
) -> DataFrame:
    """Return each operator row with its assigned shift name, or null if the shift is unknown."""
    enriched = lookup(operators, shifts, [*scope, "shift_id"])
    return enriched.select(*scope, *MART_COLUMNS["dim_operators"])


def date_dimension(runs: DataFrame, *scope: str) -> DataFrame:
    """Return one row per day from the first to the last production date of ``runs``."""
    first_day = F.unix_date(F.min("production_date"))
    last_day = F.unix_date(F.max("production_date"))
    date_range = runs.groupBy(*scope).agg(
        F.sequence(first_day, last_day).alias("day_numbers")
    )
    days = date_range.select(*scope, F.explode("day_numbers").alias("day_number"))
    enriched = days.withColumns(
        calendar.day_attributes(F.date_from_unix_date("day_number"))
    )
    return enriched.drop("day_number")


def _build_production_mart(
    runs: DataFrame,
    machines: DataFrame,
    stops: DataFrame,
    reasons: DataFrame,
    *scope: str
) -> DataFrame:
    return build_production_fact(
        runs, machines, aggregate_run_downtime(stops, reasons, *scope), *scope
    )


class MartSpec(NamedTuple):
    """A mart definition: its driving ``source`` table and the ``lookups`` that enrich it."""

    source: str
    lookups: tuple[str, ...] = ()
    make: Callable[..., DataFrame] = lambda df, *scope: df

    @property
    def parents(self) -> tuple[str, ...]:
        """The source tables that ``make`` takes, before any scope columns."""
        return (self.source, *self.lookups)


# No mart depends on another.
MART_SPECS = {
    "fct_production": MartSpec(
        "production_runs",
        ("machines", "downtime_events", "downtime_reasons"),
        _build_production_mart,
    ),
    "fct_downtime": MartSpec("downtime_events", make=downtime_fact),
    "dim_machines": MartSpec("machines"),
    "dim_products": MartSpec("products"),
    "dim_operators": MartSpec("operators", ("shifts",), operator_dimension),
    "dim_shifts": MartSpec("shifts"),
    "dim_dates": MartSpec("production_runs", make=date_dimension),
    "dim_downtime_reasons": MartSpec("downtime_reasons"),
}


def build_mart(plant: Plant, name: str) -> DataFrame:
    """Build one mart without writing it. Only its own upstream source tables need to exist."""
    return MART_SPECS[name].make(*map(plant.table, MART_SPECS[name].parents))


def build_star_schema(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all eight marts from the seven source tables without writing them."""
    return {
        name: spec.make(*map(sources.get, spec.parents))
        for name, spec in MART_SPECS.items()
    }


def load_or_build_marts(
    plant: Plant, warehouse: Warehouse | None
) -> dict[str, DataFrame]:
    """Read the marts from ``warehouse``, or build them all from the sources if any is missing."""
    if warehouse and warehouse.has_complete(MARTS, MART_COLUMNS):
        return warehouse.read_complete(MARTS, MART_COLUMNS)
    return build_star_schema(plant.tables())


def store_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a mart and return the stored table."""
    if name == "fct_production":
        # The join loses the date order. Re-sort so that date filters can skip most of each file.
        # Sorted ids also compress better.
        df = df.sortWithinPartitions("production_date", "run_id")
    return warehouse.store(MARTS, name, df)


def _rebuild_mart(plant: Plant, warehouse: Warehouse | None, name: str) -> DataFrame:
    return store_mart(
        warehouse or Warehouse.scratch(plant.spark), name, build_mart(plant, name)
    )


@job
def fct_production(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the production fact: every run with its downtime breakdown and OEE measures."""
    return _rebuild_mart(Plant(spark, source), warehouse, "fct_production")


@job
def fct_downtime(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the downtime fact: every stop, typed and stored for reporting."""
    return _rebuild_mart(Plant(spark, source), warehouse, "fct_downtime")


@job
def dim_dates(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the date dimension, covering every day of the production period."""
    return _rebuild_mart(Plant(spark, source), warehouse, "dim_dates")


@job
def dim_operators(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the operator dimension with each operator's shift name."""
    return _rebuild_mart(Plant(spark, source), warehouse, "dim_operators")


@job
def dim_machines(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the machine dimension."""
    return _rebuild_mart(Plant(spark, source), warehouse, "dim_machines")


@job
def dim_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension."""
    return _rebuild_mart(Plant(spark, source), warehouse, "dim_products")


@job
def dim_shifts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the shift dimension."""
    return _rebuild_mart(Plant(spark, source), warehouse, "dim_shifts")


@job
def dim_downtime_reasons(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the downtime reason dimension."""
    return _rebuild_mart(Plant(spark, source), warehouse, "dim_downtime_reasons")


@job
def downtime_by_run(spark: SparkSession, source: Source) -> DataFrame:
    """Total the stop minutes of every run id, including runs that were never exported."""
    plant = Plant(spark, source)
    return aggregate_run_downtime(plant.stops, plant.reasons)


@job
def production_period(spark: SparkSession, source: Source) -> DataFrame:
    """Report the date range and its working days; a large gap suggests an outlier date."""
    first_date = F.min("production_date")
    last_date = F.max("production_date")
    return Plant(spark, source).runs.agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.coalesce(F.datediff(last_date, first_date) + 1, F.lit(0))
        .cast("bigint")
        .alias("n_days"),
        F.count_distinct("production_date").alias("n_working_days"),
    )
