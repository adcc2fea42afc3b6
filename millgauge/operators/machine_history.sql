-- The scored, dated runs of listed machines.
SELECT *
FROM ${measured_runs}
WHERE is_listed AND oee IS NOT NULL AND production_date IS NOT NULL
