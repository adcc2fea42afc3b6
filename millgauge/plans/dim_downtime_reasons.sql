-- One row per stop reason.
FROM ${stg_downtime_reasons}
