-- One row per machine.
FROM ${stg_machines}
