-- Five or more successive working days under the 85% target.
WITH days AS (
    SELECT machine_id, production_date, sum(points - 8500) < 0 AS is_below
    FROM ${machine_history}
    GROUP BY ALL
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY machine_id ORDER BY production_date DESC)
               - row_number() OVER (PARTITION BY machine_id, is_below ORDER BY production_date DESC)
               AS n_other_days_after
    FROM days
)
SELECT machine_id,
       min(production_date) AS start_date,
       max(production_date) AS end_date,
       count(*) AS n_days,
       n_other_days_after = 0 AS is_ongoing
FROM numbered
WHERE is_below
GROUP BY machine_id, n_other_days_after
HAVING n_days >= 5
