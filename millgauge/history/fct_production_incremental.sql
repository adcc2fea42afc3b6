-- What a full rebuild gives.
SELECT run_id, production_date, machine_id,
       downtime_min, planned_downtime_min, unplanned_downtime_min, oee
FROM ${fct_production}
