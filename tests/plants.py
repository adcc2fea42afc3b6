"""Builders for test source tables. All names, IDs and values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millgauge.functions.categories import PLANNED, UNPLANNED
from millgauge.sources import schemas

TABLE_COLUMNS = {
    **schemas.SOURCE_COLUMNS,
    "production_runs": schemas.RUN_EXPORT_COLUMNS,
    "downtime_events": schemas.STOP_EXPORT_COLUMNS,
    "export_files": schemas.EXPORT_FILE_COLUMNS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DAY = date(2024, 3, 4)
NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)

VALID_MASTERS = {
    "machines": [("M1", "Press", "North", 12), ("M2", "Lathe", "South", 12)],
    "products": [("P1", "Pipe", "Tubos"), ("P2", "Valve", "Fittings")],
    "operators": [("W1", "Alex", "SA"), ("W2", "Robin", "SB")],
    "shifts": [("SA", "Early", 6, 14), ("SB", "Late", 14, 22)],
    "downtime_reasons": [("D100", "Service", PLANNED), ("D207", "Jam", UNPLANNED)],
}

# Synthetic edge cases for quoting and encoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "  padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted", then',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "gap\n\nbetween",
    "lone\rreturn",
    "ends in return\r",
    "\n",
    "#hash",
    "\ttab",
    "nul\x00inside",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "Não",
    "Na\N{COMBINING TILDE}o",
    "\N{GEAR}\N{FACTORY}",
    "null",
    "long, " * 3000,
)


def run(run_id: str | None = "R1", **overrides) -> dict:
    """Build a valid production run with an OEE of 0.9, then apply ``overrides``."""
    defaults = (run_id, DAY, "SA", "M1", "P1", "W1", 480, 480, 2400, 2160, 240, NOON)
    return dict(zip(schemas.RUN_EXPORT_COLUMNS, defaults, strict=True)) | overrides


def make_run_with_oee(oee: float, run_id: str | None = "R1", **overrides) -> dict:
    """Build a production run with the given OEE, with scrap as its only loss."""
    n_good = round(oee * 10_000)
    return run(
        run_id,
        total_count=10_000,
        good_count=n_good,
        scrap_count=10_000 - n_good,
        **overrides,
    )


def stop(event_id: str | None = "E1", **overrides) -> dict:
    """Build a ten-minute unplanned downtime event for run ``R1``, then apply ``overrides``."""
    defaults = (event_id, "R1", "M1", DAY, "D207", 10, NOON)
    return dict(zip(schemas.STOP_EXPORT_COLUMNS, defaults, strict=True)) | overrides


def write_rows(path: Path, table: str, rows) -> None:
    """Write dicts or tuples to a single Parquet file using the schema of ``table``."""
    columns = TABLE_COLUMNS[table]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a source table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_plant(folder: Path, **tables) -> str:
    """Write all source tables. Master tables default to valid rows, and the rest to empty."""
    for table in TABLE_COLUMNS:
        write_rows(
            folder / f"{table}.parquet", table, (VALID_MASTERS | tables).get(table, ())
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate source tables with data quality issues and skewed keys.

    One machine and one run ID each account for roughly a third of the rows. Values are drawn
    from small sets, so ties, duplicates and boundary timestamps are common.
    """
    rng = random.Random(seed)

    def one_of(*values):
        return rng.choice(values)

    def maybe_corrupt(value, *edge_cases):
        return one_of(None, *edge_cases) if rng.random() < 0.08 else value

    def sample_skewed(values):
        return values[0] if rng.random() < 0.35 else rng.choice(values)

    # The last two IDs sort differently by code point than by UTF-16 code unit.
    machine_ids = [
        "MC000000",
        "M1",
        "M2",
        "m2",
        "",
        "M\N{FULLWIDTH TILDE}",
        "M\N{FACTORY}",
    ]
    product_ids = ["PR0000000", "P1", "P2", "P=3"]
    operator_ids = ["W1", "W2", "W3", "W4", ""]
    categories = {
        "D207": UNPLANNED,
        "D100": PLANNED,
        "D110": PLANNED,
        "D201": UNPLANNED,
        "D601": "Externa",
        "D602": "Na\N{COMBINING TILDE}o planejada",
        "D603": None,
        "": "planejada ",
    }
    start_dates = (
        date(2023, 3, 10),
        date(2023, 6, 20),
        date(2024, 2, 20),
        date(2024, 5, 25),
    )
    days = [start + timedelta(days=n) for start in start_dates for n in range(0, 46, 2)]

    def sample_export_time(day: date) -> datetime:
        hours = one_of(0, 6, 12, 12, 24, 24, 36, 48, 24 * 13, 24 * 100, -24)
        micros = one_of(0, 0, 0, 0, 1, -1)
        return datetime.combine(day, datetime.min.time(), UTC) + timedelta(
            0, 3600 * hours, micros
        )

    runs, stops = [], []
    for run_index in range(700):
        day, machine_id = rng.choice(days), sample_skewed(machine_ids)
        run_id = "CATCH-ALL" if run_index % 3 == 0 else f"R{run_index}"
        run_minutes = one_of(480, 444, 408, 400, 240)
        total_count = one_of(2400, 2040, 2000, 800, 746)
        scrap_count = maybe_corrupt(one_of(0, 0, 10, 20), 700, -5)
        runs.append(
            run(
                maybe_corrupt(run_id, "", "r1"),
                production_date=maybe_corrupt(day, date(2022, 10, 17)),
                shift_id=maybe_corrupt(one_of("SA", "SB", "SC"), "sa", "SD"),
                machine_id=maybe_corrupt(machine_id, "M1 ", "GONE"),
                product_id=maybe_corrupt(sample_skewed(product_ids), "p1"),
                operator_id=maybe_corrupt(sample_skewed(operator_ids), "TEMP"),
                planned_time_min=maybe_corrupt(480, 0, 240, -480),
                run_time_min=maybe_corrupt(run_minutes, 0, 500, -60),
                total_count=maybe_corrupt(total_count, 0, -10),
                good_count=maybe_corrupt(
                    total_count - (scrap_count or 0), 57, -57, 0, total_count + 1
                ),
                scrap_count=scrap_count,
                exported_at=sample_export_time(day),
            )
        )
        for stop_index in range(one_of(0, 1, 2, 3, 5)):
            stops.append(
                stop(
                    maybe_corrupt(f"E{run_index:03}-{stop_index}", "", "SAME"),
                    run_id=maybe_corrupt(run_id, "NEVER-SENT"),
                    machine_id=maybe_corrupt(machine_id, "M1", "GONE"),
                    production_date=maybe_corrupt(day, day + timedelta(days=1)),
                    reason_id=maybe_corrupt(
                        sample_skewed(list(categories)), "d207", "D999"
                    ),
                    duration_min=maybe_corrupt(
                        one_of(1, 5, 29, 30, 72, 120, 240), 0, -7, 3000
                    ),
                    exported_at=sample_export_time(day),
                )
            )

    def add_reexports(rows: list[dict], *updatable_columns: str) -> list[dict]:
        reexports = [rows[1]] * 40
        for row in rng.choices(rows, k=len(rows) // 4):
            timestamp_override = {
                "exported_at": row["exported_at"]
                + timedelta(days=one_of(0, 0, 1, 40, 200))
            }
            column = one_of(*updatable_columns)
            reexports.append(
                row
                | timestamp_override
                | one_of({}, {column: rng.choice(rows)[column]})
            )
        return rng.sample(rows + reexports, len(rows) + len(reexports))

    def sample_name() -> str | None:
        return one_of(*EDGE_CASE_TEXTS)

    lines = ["Setor Comum", "North", "North", "North", None, "", "", "Spare"]
    cycle_times = [12, 27, 12, 0, None, 5, -12, 12]
    groups = ["Tubos", "Tubos ", None, "Tubos", ""]
    return {
        "machines": [
            (m, sample_name(), *rest)
            for m, *rest in zip([*machine_ids, "IDLE"], lines, cycle_times)
        ],
        "products": [
            (p, sample_name(), group)
            for p, group in zip([*product_ids, "UNMADE"], groups)
        ],
        "operators": [("W1", "Twice", "SA")] * 2
        + [
            (one_of(None, *operator_ids), sample_name(), one_of("SA", "SB", "sb", None))
            for _ in range(9)
        ],
        "shifts": [
            ("SA", sample_name(), 6, 14),
            ("SB", sample_name(), 6, 22),
            ("SC", "Vigília", 22, 6),
            ("SD", None, None, None),
        ],
        "downtime_reasons": [
            (r, sample_name(), c) for r, c in (categories | {"D699": "Unused"}).items()
        ],
        "production_runs": add_reexports(
            runs, "good_count", "production_date", "machine_id"
        ),
        "downtime_events": add_reexports(
            stops, "reason_id", "production_date", "duration_min"
        ),
    }
