"""The dashboard's data model over an export, in which tables are linked by shared column names.

The model must have a single join path between any two tables, or selections become ambiguous.
Columns that would create a circular reference are therefore excluded: stops join to machines and
dates through their run, and operators join to shifts through the runs they worked.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from millgauge.jobs import job
from millgauge.operators.profiles import ProfileField, profile_fields
from millgauge.plans.export import EXPORT_FOLDER, read_export
from millgauge.plans.marts import load_or_build_marts
from millgauge.sources.csv_tables import write_tables
from millgauge.sources.plant import Plant, Source
from millgauge.sources.warehouse import Warehouse

EXCLUDED_COLUMNS = {
    "dim_operators": ("shift_id", "shift_name"),
    "fct_production": ("ideal_cycle_time_sec",),
    "fct_downtime": ("machine_id", "production_date"),
}
COLUMN_RENAMES = {"dim_dates": {"date_day": "production_date"}}


def load_model(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Load the model from ``export_dir`` and register each table as a temp view of the same name."""
    model = {
        name: df.drop(*EXCLUDED_COLUMNS.get(name, ())).withColumnsRenamed(
            COLUMN_RENAMES.get(name, {})
        )
        for name, df in read_export(spark, export_dir).items()
    }
    for name, df in model.items():
        df.createOrReplaceTempView(name)
    return model


def resolve_relationships(columns: Mapping[str, Iterable[str]]) -> list[ProfileField]:
    """Return every column with its linked table, if any. Raise ``ValueError`` on a cycle."""
    tables_by_column = defaultdict(list)
    for table, names in columns.items():
        for name in names:
            tables_by_column[name].append(table)

    reachable = {table: {table} for table in columns}
    fields = []
    for name, (table, *linked_tables) in tables_by_column.items():
        if not linked_tables:
            fields.append(ProfileField(table, name))
            continue
        if len(linked_tables) > 1 or linked_tables[0] in reachable[table]:
            raise ValueError(
                f"Column {name} makes a loop through {table} and {', '.join(linked_tables)}."
            )
        connected = reachable[table] | reachable[linked_tables[0]]
        reachable.update(dict.fromkeys(connected, connected))
        fields += [
            ProfileField(table, name, linked_tables[0]),
            ProfileField(linked_tables[0], name, table),
        ]
    return fields


@job
def bi_model_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the marts, load the files as the dashboard model, and profile its relationships.

    ``n_unlinked`` counts the rows with no match in the linked table. If ``warehouse``
    has been built, its stored marts are exported and the source is not read.
    """
    export_dir = (warehouse or Warehouse.scratch(spark)).folder(EXPORT_FOLDER)
    write_tables(
        spark, load_or_build_marts(Plant(spark, source), warehouse), export_dir
    )
    model = load_model(spark, export_dir)
    fields = resolve_relationships({name: df.columns for name, df in model.items()})
    return profile_fields(model, fields).selectExpr(
        "table_name",
        "column_name",
        "n_rows",
        "n_distinct",
        "parent_name AS linked_table",
        "n_null + n_orphaned AS n_unlinked",
    )
