-- The declared columns of every run row.
SELECT * EXCLUDE (exported_at) FROM production_runs
