"""Read the plant's source tables from a folder of ``TABLE.parquet`` files or named DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millgauge.sources.folders import exists, read_parquet
from millgauge.sources.schemas import (
    EXPORT_FILE_COLUMNS,
    RUN_EXPORT_COLUMNS,
    SOURCE_COLUMNS,
    STOP_EXPORT_COLUMNS,
    Columns,
    build_cast_exprs,
)

Source = str | Mapping[str, DataFrame]


class MissingSourceError(LookupError):
    """A source table or one of its declared columns is missing."""


@dataclass(frozen=True)
class Plant:
    """Lazy access to the source tables. Nothing is filtered, trimmed or deduplicated."""

    spark: SparkSession
    source: Source

    def location(self, name: str) -> str | None:
        """Return the path of table ``name``, or None if the tables were given as DataFrames."""
        return (
            None
            if isinstance(self.source, Mapping)
            else f"{self.source}/{name}.parquet"
        )

    def checked(self, name: str, columns: Columns) -> DataFrame:
        """Validate that the table exists and has all of ``columns``, then return it unchanged."""
        location = self.location(name)
        if not (exists(self.spark, location) if location else name in self.source):
            raise MissingSourceError(f"Source table {location or name} is missing.")
        df = read_parquet(self.spark, location) if location else self.source[name]
        if missing_cols := [column for column in columns if column not in df.columns]:
            raise MissingSourceError(
                f"Source table {name} lacks {', '.join(missing_cols)}."
            )
        return df

    def table(self, name: str) -> DataFrame:
        """Return the declared columns of a source table, cast to their declared types.

        A missing table or column raises ``MissingSourceError``.
        """
        return self._typed(name, SOURCE_COLUMNS[name])

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven source tables, keyed by name."""
        return {name: self.table(name) for name in SOURCE_COLUMNS}

    @property
    def machines(self) -> DataFrame:
        """One row per machine."""
        return self.table("machines")

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("products")

    @property
    def operators(self) -> DataFrame:
        """The operator list. Unlike the other master tables, it may have duplicate or null ids."""
        return self.table("operators")

    @property
    def shifts(self) -> DataFrame:
        """One row per shift."""
        return self.table("shifts")

    @property
    def reasons(self) -> DataFrame:
        """One row per stop reason."""
        return self.table("downtime_reasons")

    @property
    def runs(self) -> DataFrame:
        """All exported run rows, including duplicates and corrections."""
        return self.table("production_runs")

    @property
    def stops(self) -> DataFrame:
        """All exported stop rows, including duplicates and corrections."""
        return self.table("downtime_events")

    @property
    def run_exports(self) -> DataFrame:
        """:attr:`runs` with ``exported_at``, the arrival timestamp of each row."""
        return self._typed("production_runs", RUN_EXPORT_COLUMNS)

    @property
    def stop_exports(self) -> DataFrame:
        """:attr:`stops` with ``exported_at``, the arrival timestamp of each row."""
        return self._typed("downtime_events", STOP_EXPORT_COLUMNS)

    @property
    def export_files(self) -> DataFrame:
        """The files delivered by remote sites, one row per file with its full content."""
        return self._typed("export_files", EXPORT_FILE_COLUMNS)

    def _typed(self, name: str, columns: Columns) -> DataFrame:
        return self.checked(name, columns).selectExpr(*build_cast_exprs(columns))
