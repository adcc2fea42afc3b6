-- The Kaplan-Meier curve of the days between breakdowns per line.
WITH gaps AS (
    SELECT production_line,
           gap_days IS NOT NULL AS has_failed,
           coalesce(gap_days, (SELECT max(production_date) FROM production_runs
                               WHERE machine_id = g.machine_id) - g.production_date) AS days
    FROM ${breakdown_gaps} g JOIN machines USING (machine_id)
    WHERE production_line IS NOT NULL
), steps AS (
    SELECT production_line,
           days AS gap_days,
           count(*) AS n_failed,
           (SELECT count(*) FROM gaps
            WHERE production_line = g.production_line AND days >= g.days) AS n_at_risk
    FROM gaps g
    WHERE has_failed
    GROUP BY production_line, days
)
SELECT *,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY production_line ORDER BY gap_days)
           AS survival
FROM steps
