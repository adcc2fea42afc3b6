-- Listed machines without a run for three working days or more, and for longer than ever before.
WITH dates AS (
    SELECT DISTINCT production_date AS day FROM production_runs
), working_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no
    FROM dates d WHERE EXISTS (FROM dates near WHERE abs(near.day - d.day) BETWEEN 1 AND 7)
), days AS (
    SELECT machine_id, day, day_no,
           day_no - 1 - lag(day_no) OVER (PARTITION BY machine_id ORDER BY day) AS pause
    FROM production_runs JOIN working_days ON day = production_date
    GROUP BY machine_id, day, day_no
), silences AS (
    SELECT machine_id, production_line, max(day) AS last_run_date,
           (SELECT count(*) FROM working_days) - max(day_no) AS silent_days,
           coalesce(max(pause), 0) AS longest_pause_days
    FROM days JOIN machines USING (machine_id)
    GROUP BY machine_id, production_line
)
FROM silences WHERE silent_days > longest_pause_days AND silent_days >= 3
