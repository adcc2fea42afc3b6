-- The latest row of each run id; of several exported at once, the greatest.
SELECT *
FROM ${run_moments}
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY run_id)
