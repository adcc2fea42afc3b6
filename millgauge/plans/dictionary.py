"""The data dictionary: catalog metadata, tests and lineage for each model."""

from pyspark.sql import DataFrame, SparkSession

from millgauge.jobs import job
from millgauge.plans.build import built
from millgauge.plans.marts import MART_COLUMNS, MART_SPECS
from millgauge.plans.staging import build_staging
from millgauge.quality.data_tests import DECLARED_TESTS
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import SOURCE_COLUMNS
from millgauge.sources.warehouse import MARTS, STAGING, Warehouse

_COLUMNS = (
    "model_name",
    "column_name",
    "data_type",
    "model_comment",
    "column_comment",
    "test_names",
    "parents",
)


def build_lineage() -> dict[tuple[str, str], list[str]]:
    """Map each ``(layer, model)`` to its direct upstream dependencies."""
    views = {(STAGING, f"stg_{table}"): [table] for table in SOURCE_COLUMNS}
    marts = {
        (MARTS, name): [f"stg_{parent}" for parent in spec.parents]
        for name, spec in MART_SPECS.items()
    }
    return views | marts


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per model and column, with types and descriptions read from the catalog."""
    tests = {
        (test.model, test.column): ",".join(sorted(test.names))
        for test in DECLARED_TESTS
    }
    rows = []
    for (layer, model), parents in build_lineage().items():
        description = warehouse.spark.catalog.getTable(
            warehouse.name(layer, model)
        ).description
        for column in warehouse.table(layer, model).schema:
            comments = (description, column.metadata.get("comment"))
            tests_and_parents = (
                tests.get((model, column.name)),
                ",".join(sorted(parents)),
            )
            rows.append(
                (
                    model,
                    column.name,
                    column.dataType.simpleString(),
                    *comments,
                    *tests_and_parents,
                )
            )
    return create_literal_df(warehouse.spark, dict.fromkeys(_COLUMNS, "string"), rows)


@job
def warehouse_catalog(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Document the warehouse in its catalog, and list each column's description, tests and lineage.

    Existing marts are only registered and documented; their data is not rewritten.
    """
    plant = Plant(spark, source)
    warehouse = built(plant, warehouse)
    build_staging(warehouse, plant)
    for name, df in warehouse.read_complete(MARTS, MART_COLUMNS).items():
        warehouse.attach(MARTS, name, warehouse.location(MARTS, name), df.schema)
    return build_data_dictionary(warehouse)
