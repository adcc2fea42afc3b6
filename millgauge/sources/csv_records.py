"""Split CSV text into numbered records and parse them into typed rows and rejected records.

A *records* DataFrame has one row per record: the columns that identify its file, the file's
``header`` names, ``record_no``, and the record's original ``text``. Record 0 is the header itself.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgauge.functions.csv_text import (
    has_unclosed_quote,
    parse_header,
    split_fields,
    split_records,
    cast_field,
)
from millgauge.operators.joins import lookup
from millgauge.sources.folders import materialize
from millgauge.sources.schemas import Columns, to_ddl

# A block of lines starts outside or inside a quoted field. For each initial state, a line's markers
# hold the running count of records started in its block and whether it starts and ends in quotes.
_QUOTE_STATES = ("outside", "inside")
_MARKER_COLUMNS = {
    "n_begun": "bigint",
    "starts_open": "boolean",
    "ends_open": "boolean",
}


def _with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns through a generator so that downstream filters do not re-evaluate them."""
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline_outer(array(struct({struct_fields})))")


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Split whole files, held in the ``content`` column, into records without a shuffle."""
    id_columns = [name for name in files.columns if name != "content"]
    return (
        files.selectExpr(*id_columns, f"{split_records('content')} AS records")
        .selectExpr("*", f"{parse_header('get(records, 0)')} AS header")
        .selectExpr(
            *id_columns, "header", "posexplode_outer(records) AS (record_no, text)"
        )
        .filter("record_no IS NOT NULL")
        .selectExpr(*id_columns, "header", "bigint(record_no) AS record_no", "text")
    )


def assemble_records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble records from blocks of lines, for files too large to read in a single task.

    ``lines`` has ``path``, ``table_name``, ``block``, ``line_no`` (ascending within a block) and
    ``line``. Whether a line starts a record or continues a quoted field depends on all preceding
    quotes. Each block therefore numbers its records speculatively for both initial quote states,
    and a prefix scan over the blocks resolves the actual state.
    """
    marked = materialize(_with_line_markers(lines))
    blocks = marked.groupBy("path", "block").agg(
        *(F.max_by(c, "line_no").alias(c) for c in _QUOTE_STATES)
    )

    # A block either resets the quote state to a fixed value or propagates it, possibly inverted.
    window = Window.partitionBy("path").orderBy("block")
    is_reset = F.col("outside.ends_open") == F.col("inside.ends_open")
    is_inverted = (
        F.count_if(F.col("outside.ends_open") & ~is_reset).over(window) % 2 == 1
    )
    reset_state = F.when(is_reset, F.col("outside.ends_open") != F.col("is_inverted"))
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(window), F.lit(False)
    )
    ends_inside = last_reset_state != F.col("is_inverted")
    markers = F.expr("if(starts_inside, inside, outside)")
    block_starts = (
        blocks.withColumn("is_inverted", is_inverted)
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(window))
        .withColumn(
            "n_before", F.sum(markers["n_begun"]).over(window) - markers["n_begun"]
        )
        .select("path", "block", "starts_inside", "n_before")
    )

    numbered = (
        lookup(marked, materialize(block_starts), ["path", "block"])
        .filter(markers["starts_open"] | ~F.col("is_blank"))
        .withColumn("record_no", F.col("n_before") + markers["n_begun"] - 1)
    )
    records = _join_lines(
        numbered, is_whole=~markers["starts_open"] & ~markers["ends_open"]
    )
    headers = records.filter("record_no = 0").selectExpr(
        "path", f"{parse_header('text')} AS header"
    )
    records_with_header = lookup(records, materialize(headers), "path")
    return records_with_header.select(
        "path", "table_name", "header", "record_no", "text"
    )


def _compute_line_markers(
    lines: pa.RecordBatch, n_records: int, in_quotes: bool
) -> pa.StructArray:
    """Compute markers for consecutive lines, given the initial record count and quote state."""
    from_outside, from_inside = (
        np.array(lines[f"open_from_{state}"]) for state in _QUOTE_STATES
    )
    is_inverted = np.logical_xor.accumulate(from_outside & ~from_inside)
    reset_idx = np.where(from_outside == from_inside, np.arange(1, len(lines) + 1), 0)
    reset_state = np.append(in_quotes, from_outside ^ is_inverted)[
        np.maximum.accumulate(reset_idx)
    ]
    ends_open = reset_state ^ is_inverted
    starts_open = np.append(in_quotes, ends_open[:-1])
    record_count = n_records + np.cumsum(~starts_open & ~np.array(lines["is_blank"]))
    return pa.StructArray.from_arrays(
        [record_count, starts_open, ends_open], list(_MARKER_COLUMNS)
    )


def _with_line_markers(lines: DataFrame) -> DataFrame:
    """Add each line's markers for both :data:`_QUOTE_STATES`.

    A task reads a block's lines in order, so it can track the running state locally. A window
    function would have to shuffle all the text first.
    """

    def add_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = defaultdict(lambda: [(0, False), (0, True)])
        for batch in batches:
            boundaries = (
                pc.run_end_encode(batch[name]).run_ends for name in ("path", "block")
            )
            for start, end in pairwise([0, *np.union1d(*boundaries)]):
                chunk = batch[start:end]
                block_key = (chunk["path"][0].as_py(), chunk["block"][0].as_py())
                markers = [
                    _compute_line_markers(chunk, *state) for state in states[block_key]
                ]
                last_markers = (array[-1].as_py() for array in markers)
                states[block_key] = [
                    (last["n_begun"], last["ends_open"]) for last in last_markers
                ]
                yield pa.record_batch(
                    [*chunk.columns, *markers], [*chunk.schema.names, *_QUOTE_STATES]
                )

    flagged = lines.selectExpr(
        "*",
        f"{has_unclosed_quote('line')} AS open_from_outside",
        f"{has_unclosed_quote('(char(34) || line)')} AS open_from_inside",
        r"line IN ('', '\r') AS is_blank",
    )
    marker_schema = dict.fromkeys(_QUOTE_STATES, f"struct<{to_ddl(_MARKER_COLUMNS)}>")
    return flagged.mapInArrow(add_markers, to_ddl(dict(flagged.dtypes) | marker_schema))


def _join_lines(numbered_lines: DataFrame, is_whole: Column) -> DataFrame:
    """Concatenate each record's lines into ``text``. Only multiline records are shuffled."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))[
        "line"
    ]
    multiline = numbered_lines.filter(~is_whole).groupBy(
        "path", "table_name", "record_no"
    )
    joined = multiline.agg(F.array_join(sorted_lines, "\n").alias("line"))
    records = numbered_lines.filter(is_whole).select(*joined.columns).union(joined)
    text = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return records.withColumn("text", text).drop("line")


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` and ``is_aligned``, which is true if the field count matches the header."""
    split = _with_columns_evaluated_once(records, fields=split_fields("text"))
    return split.selectExpr(
        "*", "size(fields) = size(header) AND size(fields) > 0 AS is_aligned"
    )


def parse_records(records: DataFrame, columns: Columns) -> DataFrame:
    """Add the declared ``columns``, matched by header name, and each record's validation result.

    ``cause`` is null for a valid record, otherwise ``field_count``, ``bad_date`` or
    ``bad_number``. ``column_name`` is the leftmost column in the file with that error.
    """
    return _parse_columns(records, columns, dict.fromkeys(columns, "true"))


def validate_records(records: DataFrame, schemas: Mapping[str, Columns]) -> DataFrame:
    """Validate records of any ``table_name`` in a single pass.

    Adds the same validation result as :func:`parse_records`, without the parsed columns.
    """
    columns, table_filters = {}, defaultdict(list)
    for table, schema in schemas.items():
        for name in (name for name, dtype in schema.items() if dtype != "string"):
            columns[name] = schema[name]
            table_filters[name].append(f"table_name = '{table}'")
    filters = {
        name: " OR ".join(conditions) for name, conditions in table_filters.items()
    }
    return _parse_columns(records, columns, filters).drop(*columns)


def _parse_columns(
    records: DataFrame, columns: Columns, filters: Mapping[str, str]
) -> DataFrame:
    """Parse each of ``columns`` from the records that match its SQL predicate in ``filters``."""
    positions = [
        f"if({filters[name]}, int(array_position(header, '{name}')), 0) AS _place_{name}"
        for name in columns
    ]
    fields = [f"get(fields, _place_{name} - 1) AS _field_{name}" for name in columns]
    casts = {
        name: cast_field(f"_field_{name}", dtype) for name, dtype in columns.items()
    }
    data = with_fields(records.filter("record_no > 0"))
    extracted = data.selectExpr("*", *positions).selectExpr("*", *fields)

    def first_error_pos(dtype: str) -> str:
        names = [name for name in columns if columns[name] == dtype]
        errors = [
            f"if(_field_{n} != '' AND {n} IS NULL, _place_{n}, NULL)" for n in names
        ]
        # ``least`` needs two arguments even if the table has no column of this type.
        return f"least({', '.join([*errors, 'NULL', 'int(NULL)'])})"

    validated = _with_columns_evaluated_once(extracted, **casts).selectExpr(
        "*",
        f"{first_error_pos('date')} AS bad_date",
        f"{first_error_pos('bigint')} AS bad_number",
    )
    return validated.selectExpr(
        *(name for name in records.columns if name != "header"),
        *columns,
        """CASE WHEN NOT is_aligned THEN 'field_count'
                WHEN bad_date IS NOT NULL THEN 'bad_date'
                WHEN bad_number IS NOT NULL THEN 'bad_number' END AS cause""",
        "if(is_aligned, get(header, nvl(bad_date, bad_number) - 1), NULL) AS column_name",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_records` that passed validation."""
    return parsed.filter("cause IS NULL")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_records` that failed validation."""
    return parsed.filter("cause IS NOT NULL")
