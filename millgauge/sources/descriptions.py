"""Descriptions of warehouse tables and columns, stored as comments in the catalog."""

_SOURCE_DESCRIPTIONS = {
    "machines": "The machine list, with each machine's line and ideal pace",
    "products": "The product list",
    "operators": "The operator list, in which a badge may repeat",
    "shifts": "The shifts of a working day",
    "downtime_reasons": "The reasons for which a machine can stop",
    "production_runs": "Exported runs, copies and corrections included",
    "downtime_events": "Exported stops, copies and corrections included",
}

TABLE_DESCRIPTIONS = {
    **{table: f"{text}, as loaded." for table, text in _SOURCE_DESCRIPTIONS.items()},
    **{
        f"stg_{table}": f"{text}, in the declared types."
        for table, text in _SOURCE_DESCRIPTIONS.items()
    },
    "fct_production": "Output and effectiveness. One row per run: a machine, a shift and a date.",
    "fct_downtime": "Lost time. One row per stop of a machine.",
    "dim_machines": "One row per machine.",
    "dim_products": "One row per product.",
    "dim_operators": "One row per entry of the operator list, with the name of the home shift.",
    "dim_shifts": "One row per shift.",
    "dim_dates": "One row per day from the first to the last production date.",
    "dim_downtime_reasons": "One row per stop reason.",
    "oee_cube": "Output and effectiveness by any combination of line, shift, category and month.",
}

# A column name has the same meaning in every table.
COLUMN_DESCRIPTIONS = {
    "run_id": "The run. A copy or a correction repeats its id.",
    "event_id": "The stop. Within a run, ids ascend with time.",
    "machine_id": "The machine or pooled work centre.",
    "product_id": "The product that was made.",
    "operator_id": "The operator's badge.",
    "shift_id": "The shift.",
    "reason_id": "Why the machine stopped.",
    "production_date": "The day on which the shift began.",
    "production_line": "The line to which the machine belongs.",
    "reason_category": "Planejada for planned stops, Não planejada for unplanned ones.",
    "ideal_cycle_time_sec": "Seconds per piece at the machine's ideal pace.",
    "planned_time_min": "Minutes for which the run was scheduled.",
    "run_time_min": "Minutes in which the machine produced.",
    "duration_min": "Minutes lost to the stop.",
    "downtime_min": "Minutes of all stops, whatever their category.",
    "planned_downtime_min": "Minutes of planned stops.",
    "unplanned_downtime_min": "Minutes of unplanned stops.",
    "total_count": "Pieces made.",
    "good_count": "Pieces accepted.",
    "scrap_count": "Pieces rejected.",
    "availability": "Run time over planned time.",
    "performance": "Pieces made over pieces possible: at most 1, and 1 where undefined.",
    "quality": "Pieces accepted over pieces made.",
    "oee": "Overall equipment effectiveness: availability times performance times quality.",
    "day_of_week": "0 for Sunday up to 6 for Saturday.",
    "year_month": "The month, as yyyy-MM.",
}
