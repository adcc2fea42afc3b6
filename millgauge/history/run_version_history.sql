-- Each run's versions, with the period during which each was current.
WITH packed AS (
    SELECT *,
           (production_date, shift_id, machine_id, product_id, operator_id, planned_time_min,
            run_time_min, total_count, good_count, scrap_count) AS version
    FROM ${run_moments}
), changes AS (
    FROM packed
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY run_id ORDER BY exported_at)
)
SELECT * EXCLUDE (exported_at, version),
       row_number() OVER in_time AS version_no,
       exported_at AS valid_from,
       lead(exported_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY run_id ORDER BY exported_at)
