"""The warehouse: Parquet tables under one root folder, registered in Spark's catalog by layer."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from millgauge.sources.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from millgauge.sources.folders import (
    SUCCESS_MARKER,
    to_absolute_path,
    exists,
    make_folder,
    create_overwrite_writer,
    create_scratch_folder,
)
from millgauge.sources.schemas import Columns, to_ddl, quote_identifier

RAW, STAGING, MARTS, AUDIT, MODELS = LAYERS = (
    "raw",
    "staging",
    "marts",
    "audit",
    "models",
)

# Folders alongside the layers, for tables maintained by incremental and streaming jobs.
HISTORY, LIVE = "history", "live"

# Ids make up much of a table, and zstd compresses them far better than Spark's default codec.
COMPRESSION = "zstd"


class IncompleteTableError(RuntimeError):
    """A table was never written, or its last write was interrupted."""


def _build_comment_clause(description: str | None) -> str:
    """Return a SQL ``COMMENT`` clause, or an empty string if there is no description."""
    return f' COMMENT r"{description}"' if description else ""


def _with_column_comments(table: str, schema: StructType) -> StructType:
    """Return ``schema`` with column comments added if the table is documented."""
    descriptions = COLUMN_DESCRIPTIONS if table in TABLE_DESCRIPTIONS else {}
    comments = {
        name: {"comment": description} for name, description in descriptions.items()
    }
    return StructType(
        [StructField(f.name, f.dataType, True, comments.get(f.name)) for f in schema]
    )


@dataclass(frozen=True)
class Warehouse:
    """Storage locations and catalog databases of the warehouse layers.

    ``databases`` maps a layer to its database name, which is used verbatim. An unmapped layer
    uses the session's current database. Tables are stored at ``root/LAYER/TABLE.parquet``, so the
    raw layer's folder is a valid ``source`` for the reports. Documented tables and views are
    registered in the catalog with their descriptions.
    """

    spark: SparkSession
    root: str
    databases: Mapping[str, str] = field(
        default_factory=lambda: {name: name for name in LAYERS}
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in scratch space with unique database names."""
        root = create_scratch_folder(spark)
        return cls(spark, root, {layer: f"{layer}_{root[-12:]}" for layer in LAYERS})

    def folder(self, *parts: str) -> str:
        """Return the path of a folder under the root."""
        return "/".join((self.root.rstrip("/"), *parts))

    def location(self, layer: str, table: str) -> str:
        """Return the folder that holds a table's files."""
        return self.folder(layer, f"{table}.parquet")

    def name(self, layer: str, table: str) -> str:
        """Return the qualified name of a table or view, quoted for use in SQL."""
        return f"{self._database(layer)}.{quote_identifier(table)}"

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.name(layer, table))

    def has_complete(self, layer: str, tables: Iterable[str]) -> bool:
        """Return whether each of ``tables`` has a success marker from its last write."""
        markers = (
            f"{self.location(layer, table)}/{SUCCESS_MARKER}" for table in tables
        )
        return all(exists(self.spark, marker) for marker in markers)

    def require_complete(self, layer: str, tables: Iterable[str]) -> None:
        """Raise ``IncompleteTableError`` unless the last write of each of ``tables`` completed."""
        for table in tables:
            if not self.has_complete(layer, [table]):
                raise IncompleteTableError(
                    f"Table {table} of the {layer} layer is missing or not complete in {self.root}."
                )

    def read_complete(
        self, layer: str, schemas: Mapping[str, Columns]
    ) -> dict[str, DataFrame]:
        """Read fully written tables by path. This also works in a session with a new catalog."""
        self.require_complete(layer, schemas)
        return {
            table: self.spark.read.schema(to_ddl(columns)).parquet(
                self.location(layer, table)
            )
            for table, columns in schemas.items()
        }

    def store(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""
        location = self.location(layer, table)
        create_overwrite_writer(df).option("compression", COMPRESSION).parquet(location)
        return self.attach(layer, table, location, df.schema)

    def store_split(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        by: str,
        parts: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Overwrite several tables with one partitioned write of ``df`` and return them.

        ``parts`` maps each value of partition column ``by`` to the columns of ``TABLE_VALUE``.
        """
        location = self.location(layer, table)
        create_overwrite_writer(df).option("compression", COMPRESSION).partitionBy(
            by
        ).parquet(location)
        stored_tables = {}
        for value, columns in parts.items():
            partition_path = f"{location}/{by}={value}"
            make_folder(self.spark, partition_path)
            schema = df.select(*columns).schema
            stored_tables[value] = self.attach(
                layer, f"{table}_{value}", partition_path, schema
            )
        return stored_tables

    def attach(
        self, layer: str, table: str, location: str, schema: StructType
    ) -> DataFrame:
        """Register existing Parquet files as an external table, without copying them.

        A managed table is never replaced, since dropping it would delete its files.
        """
        catalog = self.spark.catalog
        name = self.name(layer, table)
        if not catalog.tableExists(name):
            self._create_database(layer)
        elif catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        else:
            raise FileExistsError(
                f"The name {name} is taken by a view or a managed table."
            )
        path = to_absolute_path(self.spark, location)
        commented_schema = _with_column_comments(table, schema)
        return catalog.createTable(
            name, path, "parquet", commented_schema, TABLE_DESCRIPTIONS.get(table)
        )

    def define_view(
        self, layer: str, view: str, columns: Iterable[str], query: str
    ) -> DataFrame:
        """Create or replace a view with the ``columns`` of ``query``, and return its rows."""
        self._create_database(layer)
        column_defs = (
            quote_identifier(name)
            + _build_comment_clause(COLUMN_DESCRIPTIONS.get(name))
            for name in columns
        )
        columns_sql = ", ".join(column_defs)
        view_header = f"{self.name(layer, view)} ({columns_sql}){_build_comment_clause(TABLE_DESCRIPTIONS.get(view))}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_header} AS {query}")
        return self.table(layer, view)

    def _database(self, layer: str) -> str:
        return quote_identifier(
            self.databases.get(layer) or self.spark.catalog.currentDatabase()
        )

    def _create_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(layer)} LOCATION :folder",
            {"folder": to_absolute_path(self.spark, self.folder(layer))},
        )
