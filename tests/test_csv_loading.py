"""Tests for CSV ingestion, checked against a character-by-character reference parser."""

import gzip
import random
import re
from collections import defaultdict
from datetime import date

import pytest

from millgauge.plans.inferred import to_catalog_name, raw_load_inferred
from millgauge.plans.raw import load_raw, raw_load, raw_load_rejects, raw_load_runs
from millgauge.plans.schema_drift import csv_schema_inference
from millgauge.sources.landing import Delivery, land_files
from millgauge.sources.plant import Plant
from millgauge.sources.schemas import RUN_COLUMNS, SOURCE_COLUMNS, STOP_COLUMNS
from millgauge.sources.warehouse import AUDIT, RAW, Warehouse
from millgauge.streaming.ingest import stream_file_ingest
from tests.comparison import assert_rows, collect_sorted_rows
from tests.plans import checked_writes
from tests.plants import EDGE_CASE_TEXTS, read_rows, write_plant

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
RUN_HEADER = ",".join(RUN_COLUMNS)
STOP_HEADER = ",".join(STOP_COLUMNS)

BLOCK_READ_SETTINGS = {
    "spark.millgauge.wholeFileBytes": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.files.maxPartitionBytes": "61",
    "spark.sql.files.maxPartitionNum": "8",
}

# Synthetic test values, some deliberately malformed.
NUMBERS = [
    "7",
    "-7",
    "007",
    "-0",
    "+7",
    " 7",
    "7 ",
    "7.0",
    "7.",
    "1e3",
    "-",
    '"7"',
    '""',
    '"7\n"',
]
NUMBERS += [
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "0" * 30,
    *map(str, (2**63 - 1, 2**63, -(2**63))),
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-2-3",
    "2024-13-01",
    "2024-01-01 ",
    "2024-01-01T00:00",
]
DATES += [
    "01/02/2024",
    "2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "",
]


def quote_csv_field(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"'


EDGE_CASE_MACHINES = (
    f'{BOM}"machine_id",extra,ideal_cycle_time_sec\r\n01,1.5,12\r\n\r\n02,2,x'
)
EDGE_CASE_PRODUCTS = "product_id,product_name\n" + "".join(
    f"P,{quote_csv_field(t)}\n" for t in EDGE_CASE_TEXTS
)
EDGE_CASE_OPERATORS = (
    "\n\noperator_id,duration_min,production_date\nW1,x,y\nW1,x,y\nW2\nW,1,2,3\n"
)
EDGE_CASE_RUNS = "good_count,production_date\n" + "\n".join(
    f"1,{day}\nx,{day}" for day in DATES
)
EDGE_CASE_FOLDERS = [
    "",
    "..",
    "_x",
    ".x",
    "x/y",
    "x y+z%20",
    "x=1",
    "[x]*{,}",
    "São:#?",
    "@1",
    "2",
    "2",
]
EDGE_CASE_FOLDERS += ["工場" * 60]
EDGE_CASE_FILES = [
    ("c", "products.csv", 'product_id,product_name\nP0,12" pipe\n' + "P1,fine\n" * 40),
    ("c", "machines.csv", "machine_id,ideal_cycle_time_sec\r\nM1,12\r"),
    ("c", "Odd `table`.v2.csv", "a.b,`c`,it's\n-0.0,1,2024-02-29\n0,2.5,\n1,2"),
    ("c", "帳票" * 30 + ".csv", "n\n1\n"),
    ("c", "帳票" * 30 + ".txt", "a stray file"),
    ("shifts.csv", "part-old.csv", "shift_id\nIGNORED\n"),
    ("a", "machines.csv", EDGE_CASE_MACHINES),
    ("a", "products.csv", EDGE_CASE_PRODUCTS),
    ("a", "operators.csv", EDGE_CASE_OPERATORS),
    ("a", "shifts.csv", "end_hour,shift_id,start_hour\nx,SA,y\n1,SB,y\n,,\n \n"),
    ("a", "downtime_reasons.csv", 'reason_id\n""\nD1\n" "\n'),
    (
        "a",
        "downtime_events.csv",
        "event_id,duration_min\n" + "\n".join(f"E,{n}" for n in NUMBERS),
    ),
    ("a", "production_runs.csv", EDGE_CASE_RUNS),
    ("a", "Machines.csv", "machine_id\nIGNORED\n"),
    ("a", "machines.csv.bak", "machine_id\nIGNORED\n"),
    ("a", "old/machines.csv", "machine_id\nIGNORED\n"),
    ("b", "machines.csv", None),
    ("b", "products.csv", ""),
    ("b", "shifts.csv", BOM),
    (
        "b",
        "operators.csv",
        f'Operator_id, shift_id,"odd ""name""",\n1,2024-01-01,{10**20},\n',
    ),
    ("b", "production_runs.csv", RUN_HEADER),
    (
        "b",
        "production_runs.csv",
        f"{RUN_HEADER}\n007,2024-01-02,SA, M1 ,,W1,480,470,10,9,1\n",
    ),
    *(
        (
            folder,
            "downtime_events.csv",
            f"{STOP_HEADER}\nE{index},R1,M1,2024-01-02,D1,5\n",
        )
        for index, folder in enumerate(EDGE_CASE_FOLDERS)
    ),
]


def split_csv_records(content: str | None) -> list[list[str]]:
    records, fields, in_quotes = [], [""], False
    text = (content or "").removeprefix(BOM) + "\n"
    for index, char in enumerate(text):
        in_quotes ^= char == '"' and fields[-1][:1] in ("", '"')
        if in_quotes or not (char in ",\n" or text.startswith("\r\n", index)):
            fields[-1] += char
        elif char == ",":
            fields.append("")
        elif char == "\n":
            if any('"' in field and field[0] != '"' for field in fields):
                records.append([])
            elif fields != [""]:
                records.append(
                    [f[1:-1].replace('""', '"') if f[:1] == '"' else f for f in fields]
                )
            fields = [""]
    return records


def parse_value(text: str, dtype: str):
    """Parse a non-empty field as ``dtype``, returning None if it is invalid."""
    if dtype == "bigint":
        is_bigint = re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_bigint else None
    if dtype == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    return text


def iter_table_files(data_dir: str):
    for file in read_rows(data_dir, "export_files"):
        for table in SOURCE_COLUMNS:
            if file["file_name"] == f"{table}.csv":
                header, *records = split_csv_records(file["content"]) or [[]]
                yield file, table, header, records


def reference_load(data_dir: str) -> tuple[dict[str, list], list]:
    """Return each table's accepted rows, prefixed with their source folder, and all rejects."""
    loaded = {table: [] for table in SOURCE_COLUMNS}
    rejects = []
    for file, table, header, records in iter_table_files(data_dir):
        columns = SOURCE_COLUMNS[table]
        for record_no, fields in enumerate(records, start=1):
            non_empty_fields = {
                name: text
                for name, text in zip(header, fields)
                if text and name in columns
            }
            values = {
                name: parse_value(text, columns[name])
                for name, text in non_empty_fields.items()
            }
            errors = [("field_count", None)] * (len(fields) != len(header)) + [
                (cause, name)
                for dtype, cause in (("date", "bad_date"), ("bigint", "bad_number"))
                for name, value in values.items()
                if value is None and columns[name] == dtype
            ]
            if errors:
                rejects.append((file["file_id"], table, record_no, *errors[0]))
            else:
                loaded[table].append((file["folder"], *map(values.get, columns)))
    return loaded, rejects


def reference_infer_type(values: list[str]) -> str:
    all_numeric = values and all(
        re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", v) for v in values
    )
    if all_numeric:
        return (
            "double"
            if None in [parse_value(value, "bigint") for value in values]
            else "bigint"
        )
    return (
        "date"
        if values and all(parse_value(value, "date") for value in values)
        else "string"
    )


@pytest.fixture(scope="module")
def odd_files_dir(tmp_path_factory):
    files = [(file_id, *file) for file_id, file in enumerate(EDGE_CASE_FILES, start=-3)]
    return write_plant(tmp_path_factory.mktemp("files"), export_files=files)


@pytest.fixture(params=["sample", "odd", "odd in blocks"])
def delivered(request, spark, session_with, medium_dir, odd_files_dir):
    if request.param == "odd in blocks":
        return session_with(BLOCK_READ_SETTINGS), odd_files_dir
    return spark, medium_dir if request.param == "sample" else odd_files_dir


def test_raw_tables_contain_accepted_records(delivered):
    session, data_dir = delivered
    loaded, rejects = reference_load(data_dir)
    warehouse = Warehouse.scratch(session)
    report_df = raw_load(session, data_dir, warehouse)
    expected = []
    for table, rows in loaded.items():
        assert_rows(warehouse.table(RAW, table), [row[1:] for row in rows])
        cells = [cell for row in rows for cell in row[1:]]
        n_files = sum(name == table for _, name, _, _ in iter_table_files(data_dir))
        n_rejected = sum(reject[1] == table for reject in rejects)
        n_chars = sum(len(cell) for cell in cells if isinstance(cell, str))
        expected.append(
            (table, n_files, len(rows), n_rejected, cells.count(None), n_chars)
        )
    assert_rows(report_df, expected)
    rejects_df = warehouse.table(AUDIT, "load_rejects").drop("path", "record_text")
    assert_rows(rejects_df, [reject[1:] for reject in rejects])


def test_loaded_runs_include_source_folder(delivered):
    assert_rows(
        raw_load_runs(*delivered), reference_load(delivered[1])[0]["production_runs"]
    )


def test_rejects_report_location_and_first_error(delivered):
    assert_rows(raw_load_rejects(*delivered), reference_load(delivered[1])[1])


def test_streaming_ingest_matches_batch_load(delivered):
    streamed_df = stream_file_ingest(*delivered, turn="pmod(hash(folder), 3)")
    assert_rows(streamed_df, reference_load(delivered[1])[0]["downtime_events"])


def test_inferred_types_match_reference(delivered):
    expected = []
    for file, table, header, records in iter_table_files(delivered[1]):
        for index, name in enumerate(header):
            values = [
                row[index] for row in records if len(row) == len(header) and row[index]
            ]
            declared_type = SOURCE_COLUMNS[table].get(name)
            expected.append(
                (
                    file["file_id"],
                    index + 1,
                    name,
                    reference_infer_type(values),
                    declared_type,
                )
            )
    assert_rows(csv_schema_inference(*delivered), expected)


def test_undeclared_tables_load_with_inferred_schema(delivered):
    session, data_dir = delivered
    columns = defaultdict(set)
    rows = defaultdict(list)
    n_rejected = defaultdict(int)
    for file in read_rows(data_dir, "export_files"):
        if (stem := file["file_name"].removesuffix(".csv")) != file["file_name"]:
            header, *records = split_csv_records(file["content"]) or [[]]
            columns[stem].update(header)
            rows[stem] += [
                dict(zip(header, row)) for row in records if len(row) == len(header)
            ]
            n_rejected[stem] += sum(len(row) != len(header) for row in records)
    expected = []
    for stem, name in ((stem, name) for stem in columns for name in columns[stem]):
        values = [row[name] for row in rows[stem] if row.get(name)]
        dtype, n_rows = reference_infer_type(values), len(rows[stem])
        n_distinct = len(
            {float(x) if dtype == "double" else parse_value(x, dtype) for x in values}
        )
        n_chars = sum(map(len, values)) if dtype == "string" else 0
        counts = (n_rows, n_rejected[stem], n_rows - len(values), n_distinct, n_chars)
        expected.append((stem, name, dtype, *counts))
    warehouse = Warehouse.scratch(session)
    assert_rows(raw_load_inferred(session, data_dir, warehouse), expected)
    assert all(
        warehouse.has_complete(RAW, [to_catalog_name(row[0])]) for row in expected
    )


def test_whole_file_and_block_reads_match_on_random_text(spark, session_with, tmp_path):
    # Synthetic, deliberately malformed CSV text.
    rng = random.Random(3)
    fragments = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "a", "é"]
    for index in range(60):
        text = "".join(rng.choices(fragments, k=rng.randrange(120)))
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    block_session = session_with(
        BLOCK_READ_SETTINGS | {"spark.sql.files.maxPartitionBytes": "23"}
    )
    whole_file_df, block_df = (
        Delivery(session, str(tmp_path)).records() for session in (spark, block_session)
    )
    assert collect_sorted_rows(whole_file_df) == collect_sorted_rows(block_df)


@pytest.mark.parametrize("whole_file_bytes", [100_000, 1_000, 2])
def test_gzipped_and_uncompressed_parts_yield_same_records(
    session_with, tmp_path, whole_file_bytes
):
    text = (
        f'{BOM}shift_id,shift_name\r\n\nSC,"Vigília,\n""late"""\n'
        + "SA,Alvorada\n" * 200
    )
    folder = tmp_path / "site 100%" / "shifts.csv"
    compressed = gzip.compress(text.encode())
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_bytes(text.encode())
    (folder / "part-1.csv.gz").write_bytes(compressed)
    (folder / "part-2.csv.gz").write_bytes(gzip.compress(b""))
    spark = session_with({"spark.millgauge.wholeFileBytes": str(whole_file_bytes)})

    def read_records(*names: str, part_folders: bool = True) -> list:
        paths = [str(folder / name) for name in names]
        records_df = Delivery(spark, str(tmp_path), paths, part_folders).records()
        return sorted(records_df.select("record_no", "header", "text").collect())

    uncompressed_records = read_records(part_folders=False)
    assert len(uncompressed_records) == 202 and read_records() == sorted(
        uncompressed_records * 2
    )
    with checked_writes() as scratch_paths:
        assert read_records("part-1.csv.gz") == uncompressed_records
    assert len(compressed) < 1_000 and bool(scratch_paths) == (
        len(text) > whole_file_bytes
    )


def test_scans_input_once_and_writes_accepted_rows_once(
    spark, odd_files_dir, warehouse
):
    for job in (raw_load_runs, csv_schema_inference):
        plan = job(spark, odd_files_dir)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan") == 1
    with checked_writes() as output_paths:
        raw_load(spark, odd_files_dir, warehouse)
    assert len(output_paths) == len(SOURCE_COLUMNS) + 1


def test_quarantine_preserves_original_text(spark, plant_dir, warehouse):
    # Synthetic records, two of them deliberately malformed.
    content = 'shift_id,start_hour\r\n"S,\nA",six\r\nSB,14\r\nS"C",22\r\n'
    raw_load_rejects(
        spark, plant_dir(export_files=[(1, "site", "shifts.csv", content)]), warehouse
    )
    rejects_df = warehouse.table(AUDIT, "rejected_records").select(
        "record_no", "record_text"
    )
    assert_rows(rejects_df, [(1, '"S,\nA",six'), (3, 'S"C",22')])


def test_files_are_written_unchanged_within_landing_folder(
    spark, odd_files_dir, tmp_path
):
    land_files(Plant(spark, odd_files_dir).export_files, str(tmp_path / "landing"))
    file_contents = [
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    ]
    assert sorted(file_contents) == sorted(
        (content or "").encode() for _, _, content in EDGE_CASE_FILES
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_load_overwrites_previous_data_unless_no_csv_files_exist(warehouse, tmp_path):
    for folder, name, text in (
        ("first", "products.csv", "product_id\nOLD\n"),
        ("second", "products.csv", "product_id\nP1\nP1\n"),
        ("stray", "notes.txt", "nothing"),
    ):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_text(text)
    load_raw(warehouse, str(tmp_path / "first"))
    load_raw(warehouse, str(tmp_path / "second"))
    for folder in ("stray", "absent"):
        with pytest.raises(FileNotFoundError, match=folder):
            load_raw(warehouse, str(tmp_path / folder))
    assert (
        collect_sorted_rows(warehouse.table(RAW, "products"))
        == [("P1", None, None)] * 2
    )
