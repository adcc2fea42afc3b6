-- One row per shift.
FROM ${stg_shifts}
