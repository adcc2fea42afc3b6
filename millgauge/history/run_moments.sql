-- The greatest row of each run id and arrival time.
SELECT DISTINCT ON (run_id, exported_at) *
FROM production_runs
WHERE run_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
