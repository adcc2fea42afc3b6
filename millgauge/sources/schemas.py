"""Schemas of the production system's seven source tables."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Column names and Spark types of each source table, in the order the system exports them.
SOURCE_COLUMNS: dict[str, Columns] = {
    "machines": {
        "machine_id": "string",
        "machine_name": "string",
        "production_line": "string",
        "ideal_cycle_time_sec": "bigint",
    },
    "products": {
        "product_id": "string",
        "product_name": "string",
        "product_category": "string",
    },
    "operators": {
        "operator_id": "string",
        "operator_name": "string",
        "shift_id": "string",
    },
    "shifts": {
        "shift_id": "string",
        "shift_name": "string",
        "start_hour": "bigint",
        "end_hour": "bigint",
    },
    "downtime_reasons": {
        "reason_id": "string",
        "reason_description": "string",
        "reason_category": "string",
    },
    "production_runs": {
        "run_id": "string",
        "production_date": "date",
        "shift_id": "string",
        "machine_id": "string",
        "product_id": "string",
        "operator_id": "string",
        "planned_time_min": "bigint",
        "run_time_min": "bigint",
        "total_count": "bigint",
        "good_count": "bigint",
        "scrap_count": "bigint",
    },
    "downtime_events": {
        "event_id": "string",
        "run_id": "string",
        "machine_id": "string",
        "production_date": "date",
        "reason_id": "string",
        "duration_min": "bigint",
    },
}

RUN_COLUMNS = SOURCE_COLUMNS["production_runs"]
STOP_COLUMNS = SOURCE_COLUMNS["downtime_events"]

# Non-key run columns that a correction can change. Versions are compared on these, left to right.
RUN_VALUES = tuple(name for name in RUN_COLUMNS if name != "run_id")

# Runs and stops get an arrival timestamp, which is not part of the declared source schema.
RUN_EXPORT_COLUMNS = {**RUN_COLUMNS, "exported_at": "timestamp"}
STOP_EXPORT_COLUMNS = {**STOP_COLUMNS, "exported_at": "timestamp"}

# Files delivered by remote sites but not yet loaded, one row per file.
EXPORT_FILE_COLUMNS = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "content": "string",
}


def quote_identifier(identifier: str) -> str:
    """Escape and backtick-quote an identifier for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Return ``columns`` as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def build_cast_exprs(columns: Columns) -> list[str]:
    """Return SQL expressions that cast each of ``columns`` to its declared type."""
    return [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]
