"""Upsert exports into a table that holds the latest version of each run."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.calendar import export_period_filters
from millgauge.jobs import job
from millgauge.operators.joins import materialize_distinct_keys
from millgauge.operators.rows import drop_null_rows, find_new_rows
from millgauge.operators.versions import get_newer_versions
from millgauge.session import run_concurrently
from millgauge.sources.batch_table import BatchTable
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import RUN_EXPORT_COLUMNS, RUN_VALUES
from millgauge.sources.warehouse import HISTORY, Warehouse

# Timestamps that split the archive of run exports into merge batches.
EXPORT_CUTOFFS = (
    datetime(2023, 7, 1, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 6, 1, tzinfo=UTC),
)


class LatestRuns:
    """A table of the latest exported row per run id, with ties broken by the greatest values.

    Precedence depends only on row contents, so merges are idempotent and order-independent. A merge
    writes only the changed runs, and they become visible to readers atomically. Rows with a null
    run id are deduplicated and stored in ``unidentified``.
    """

    def __init__(self, warehouse: Warehouse):
        open_table = partial(BatchTable, warehouse.spark, columns=RUN_EXPORT_COLUMNS)
        self.runs = open_table(warehouse.folder(HISTORY, "latest_runs"), key=["run_id"])
        self.unidentified = open_table(
            warehouse.folder(HISTORY, "unidentified_runs"), order="production_date"
        )

    def merge(self, export: DataFrame) -> None:
        """Upsert ``export``: insert new runs and replace those that have a newer version."""
        steps = (self._replace_older, self._set_aside)
        run_concurrently(export.sparkSession, [partial(step, export) for step in steps])

    def _replace_older(self, export: DataFrame) -> None:
        incoming = drop_null_rows(export, "run_id")
        order_columns = ("exported_at", *RUN_VALUES)
        existing = self.runs.log(keys_of=materialize_distinct_keys(incoming, "run_id"))
        self.runs.append(
            get_newer_versions(incoming, existing, "run_id", order_columns)
        )

    def _set_aside(self, export: DataFrame) -> None:
        incoming = export.filter(F.isnull("run_id"))
        existing = self.unidentified.read(where=self.unidentified.near(incoming))
        self.unidentified.append(find_new_rows(incoming, existing))


@job
def runs_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cuts: Sequence[datetime] = EXPORT_CUTOFFS,
) -> DataFrame:
    """Merge successive exports into a table that holds the latest version of each run."""
    table = LatestRuns(warehouse or Warehouse.scratch(spark))
    exports = Plant(spark, source).run_exports
    for period_filter in export_period_filters(cuts):
        table.merge(exports.filter(period_filter))
    return table.runs.read()
