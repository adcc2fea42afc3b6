"""The downtime fact table, partitioned by production month to support per-month backfills."""

import operator
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.calendar import epoch_micros, exported_between, year_month
from millgauge.jobs import job
from millgauge.plans.marts import MART_COLUMNS
from millgauge.sources.folders import create_overwrite_writer
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import to_ddl
from millgauge.sources.warehouse import HISTORY, Warehouse

FIRST_LOAD_AT = datetime(2024, 4, 1, tzinfo=UTC)
BACKFILL_MONTHS = ("2024-02", "2024-03")

_COLUMNS = {**MART_COLUMNS["fct_downtime"], "exported_at": "timestamp"}


def _is_in_month(month: str) -> Column:
    """Return a date-range predicate for ``month``, so the scan can skip other months' files."""
    first_day = F.lit(date.fromisoformat(f"{month}-01"))
    return F.col("production_date").between(first_day, F.last_day(first_day))


def _monthly_partition_writer(stops: DataFrame) -> DataFrameWriter:
    stops_with_month = stops.select(
        *_COLUMNS, year_month("production_date").alias("year_month")
    )
    # Rebalance to write a few large files per month and split skewed months across tasks.
    return create_overwrite_writer(
        stops_with_month.hint("rebalance", "year_month")
    ).partitionBy("year_month")


class MonthlyDowntime:
    """A table of all stop rows and their export timestamps, partitioned by ``year_month``."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.location = warehouse.folder(HISTORY, "fct_downtime_by_month")

    def load(self, stops: DataFrame) -> None:
        """Overwrite the whole table with ``stops``."""
        _monthly_partition_writer(stops).parquet(self.location)

    def backfill(self, stops: DataFrame, months: Sequence[str]) -> None:
        """Overwrite only the ``months`` (``yyyy-MM``) partitions with their rows from ``stops``."""
        backfill_stops = stops.filter(
            reduce(operator.or_, map(_is_in_month, months), F.lit(False))
        )
        _monthly_partition_writer(backfill_stops).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.location)
        # Dynamic partition overwrite skips months that no longer have rows, so clear them here.
        for month in months:
            if stops.filter(_is_in_month(month)).isEmpty():
                empty_df = stops.select(*_COLUMNS).limit(0)
                create_overwrite_writer(empty_df).parquet(
                    f"{self.location}/year_month={month}"
                )

    def read(self) -> DataFrame:
        """Read the table. Filtering on ``year_month`` enables partition pruning."""
        schema = to_ddl({**_COLUMNS, "year_month": "string"})
        return self._spark.read.schema(schema).parquet(self.location)


@job
def month_backfill(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_load_at: datetime = FIRST_LOAD_AT,
    months: Sequence[str] = BACKFILL_MONTHS,
) -> DataFrame:
    """Load the downtime fact as of a timestamp, then backfill selected months with late stops."""
    stops = Plant(spark, source).stop_exports
    table = MonthlyDowntime(warehouse or Warehouse.scratch(spark))
    table.load(stops.filter(exported_between(None, epoch_micros(first_load_at))))
    table.backfill(stops, months)
    return (
        table.read()
        .groupBy("year_month")
        .agg(
            F.count("*").alias("n_stops"),
            total("duration_min").alias("downtime_min"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )
