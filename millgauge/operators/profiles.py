"""Exact column profiling across multiple tables, shuffling each value at most once."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total, sum_if
from millgauge.operators.grouping import split_for_grouping
from millgauge.operators.rows import union_by_name
from millgauge.sources.literals import create_literal_df
from millgauge.sources.schemas import quote_identifier

# Each value is stored in the slot for its type, to avoid casting numbers and dates to strings.
# Unused slots get these defaults, because Spark groups faster on non-nullable keys.
_SLOT_DEFAULTS = {"text": "''", "whole": "0L", "real": "0D"}
_SLOT_BY_TYPE = {
    "bigint": ("whole", "{}"),
    "date": ("whole", "bigint(unix_date({}))"),
    "double": ("real", "{}"),
}


class ProfileField(NamedTuple):
    """A column to profile.

    Values are optionally checked against the same column of a ``parent`` table, or ``accepted``.
    """

    table: str
    column: str
    parent: str | None = None
    accepted: tuple[str, ...] = ()


def _build_cell_exprs(
    field_no: int, column: str, dtype: str, is_own: bool
) -> dict[str, str]:
    slot, template = _SLOT_BY_TYPE.get(dtype, ("text", "string({})"))
    column = quote_identifier(column)
    metadata_exprs = {
        "field_no": str(field_no),
        "is_own": str(is_own),
        "is_null": f"{column} IS NULL",
    }
    return (
        metadata_exprs
        | _SLOT_DEFAULTS
        | {slot: f"nvl({template.format(column)}, {_SLOT_DEFAULTS[slot]})"}
    )


def _select_cells(df: DataFrame, *cells: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{sql} AS {name}" for cell in cells for name, sql in cell.items())
    )


def _unpivot_cells(df: DataFrame, cells: Sequence[Mapping[str, str]]) -> DataFrame:
    """Unpivot ``df`` to one row per input row and cell. Each cell maps column names to SQL."""
    suffixed_cells = [
        {f"{name}_{i}": sql for name, sql in cell.items()}
        for i, cell in enumerate(cells)
    ]
    column_groups = ", ".join(f"({', '.join(cell)})" for cell in suffixed_cells)
    unpivot_clause = (
        f"UNPIVOT INCLUDE NULLS (({', '.join(cells[0])}) FOR cell IN ({column_groups}))"
    )
    return df.sparkSession.sql(
        "SELECT * FROM {wide} " + unpivot_clause,
        wide=_select_cells(df, *suffixed_cells),
    )


def count_values(
    tables: Mapping[str, DataFrame],
    fields: Sequence[ProfileField],
    by_column: Collection[str] = (),
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each value per field, including null, grouped by ``scope_cols``.

    The columns are ``field_no`` (the index into ``fields``), ``is_null``, ``text`` (the value of a
    string field), ``n_rows`` and ``is_orphan``. Parent keys are aggregated with the foreign keys
    that reference them, so no join is needed and hot keys are pre-aggregated before the shuffle.

    Each table is scanned once, or once per field if it is listed in ``by_column``. For a large
    Parquet table, per-field scans read no extra data and give more tasks with smaller hash tables.
    Such a table's first column is treated as its id and counted separately in bounded-size tasks.
    """
    dtypes = {name: dict(df.dtypes) for name, df in tables.items()}
    cells = defaultdict(list)
    scope_exprs = {name: quote_identifier(name) for name in scope_cols}
    for field_no, (table, column, parent, _) in enumerate(fields):
        dtype = dtypes[table][column]
        cells[table].append(
            _build_cell_exprs(field_no, column, dtype, is_own=True) | scope_exprs
        )
        if parent:
            cells[parent].append(
                _build_cell_exprs(field_no, column, dtype, is_own=False) | scope_exprs
            )
    scans = [
        _unpivot_cells(tables[name], cells[name])
        for name in cells
        if name not in by_column
    ]
    group_keys, agg_inputs = [*scope_cols, "field_no", "is_null", *_SLOT_DEFAULTS], []
    for name in by_column:
        id_col = next(
            column for column in tables[name].columns if column not in scope_cols
        )
        for cell in cells[name]:
            field = fields[int(cell["field_no"])]
            values_df = _select_cells(tables[name], cell)
            if field.column == id_col and not field.parent:
                used_slots = [
                    slot
                    for slot, default in _SLOT_DEFAULTS.items()
                    if cell[slot] != default
                ]
                agg_inputs += split_for_grouping(values_df, used_slots)
            else:
                scans.append(values_df)
    agg_inputs += [union_by_name(scans)] if scans else []
    agg_exprs = (
        F.expr("count_if(is_own) n_rows"),
        F.expr("every(is_own) AND NOT is_null is_orphan"),
    )
    counts_df = union_by_name(
        df.groupBy(*group_keys).agg(*agg_exprs) for df in agg_inputs
    )
    return counts_df.filter("n_rows > 0").drop("whole", "real")


def build_field_metadata(
    tables: Mapping[str, DataFrame], fields: Sequence[ProfileField]
) -> DataFrame:
    """Return one row per field, including its ``field_no`` and 1-based column position."""
    schema = {
        "field_no": "int",
        "table_name": "string",
        "column_name": "string",
        "parent_name": "string",
        "column_position": "bigint",
    }
    rows = [
        (field_no, table, column, parent, tables[table].columns.index(column) + 1)
        for field_no, (table, column, parent, _) in enumerate(fields)
    ]
    return create_literal_df(tables[fields[0].table].sparkSession, schema, rows)


def _is_unaccepted(fields: Sequence[ProfileField]) -> Column:
    condition = F.lit(False)
    for field_no, field in enumerate(fields):
        if field.accepted:
            condition |= (F.col("field_no") == field_no) & ~F.col("text").isin(
                *field.accepted
            )
    return condition


def profile_fields(
    tables: Mapping[str, DataFrame],
    fields: Sequence[ProfileField],
    by_column: Collection[str] = (),
    scopes_df: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`build_field_metadata` with each field's counts, which are 0 for an empty table.

    ``n_rows``, ``n_null`` and ``n_orphaned`` count rows; ``n_orphaned`` is null without a parent.
    ``n_distinct``, ``n_repeated`` and ``n_unaccepted`` count non-null values, and ``n_text_chars``
    counts code points. If given, ``scopes_df`` holds the distinct values of columns shared by all
    tables, and each of its rows gets a separate profile.
    """
    is_null = F.col("is_null")
    metrics = {
        "n_rows": total("n_rows"),
        "n_null": sum_if(is_null, "n_rows"),
        "n_orphaned": sum_if(F.col("is_orphan"), "n_rows"),
        "n_distinct": F.count_if(~is_null),
        "n_repeated": F.count_if(~is_null & (F.col("n_rows") > 1)),
        "n_unaccepted": F.count_if(~is_null & _is_unaccepted(fields)),
        "n_text_chars": total(F.length("text") * F.col("n_rows")),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    metadata_df = build_field_metadata(tables, fields)
    scope_cols = [] if scopes_df is None else scopes_df.columns
    if scope_cols:
        metadata_df = scopes_df.select(
            "*", F.inline(metadata_df.agg(F.collect_list(F.struct("*"))).scalar())
        )
    counts_df = count_values(tables, fields, by_column, scope_cols)
    return (
        metadata_df.join(
            counts_df.groupBy(*scope_cols, "field_no").agg(*agg_exprs),
            [*scope_cols, "field_no"],
            "left",
        )
        .fillna(0, list(metrics))
        .withColumn(
            "n_orphaned", F.when(F.isnotnull("parent_name"), F.col("n_orphaned"))
        )
        .drop("field_no")
    )


def build_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, null cells and code points in string columns for each table."""

    def compute_row_metrics(name: str, df: DataFrame) -> DataFrame:
        null_exprs = [f"int(`{column}` IS NULL)" for column in df.columns]
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        length_exprs = [
            "0L",
            *(f"nvl(length(`{column}`), 0)" for column in string_cols),
        ]
        return df.selectExpr(
            f"'{name}' AS table_name",
            "1 AS n_rows",
            f"{' + '.join(null_exprs)} AS n_null_cells",
            f"{' + '.join(length_exprs)} AS n_text_chars",
        )

    metrics_df = union_by_name(
        compute_row_metrics(name, df) for name, df in tables.items()
    )
    table_names_df = create_literal_df(
        metrics_df.sparkSession, {"table_name": "string"}, [(name,) for name in tables]
    )
    agg_exprs = (total(name).alias(name) for name in metrics_df.columns[1:])
    return (
        union_by_name([metrics_df, table_names_df])
        .groupBy("table_name")
        .agg(*agg_exprs)
    )
