-- Product switches on a machine, with the planned minutes of the run after each.
WITH booked AS (
    SELECT DISTINCT machine_id, production_date, start_hour, run_id, product_id
    FROM production_runs JOIN shifts USING (shift_id)
), switches AS (
    SELECT *,
           lag(product_id) OVER (
               PARTITION BY machine_id ORDER BY production_date, start_hour, run_id, product_id
           ) AS from_product_id
    FROM booked
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY from_product_id <> product_id
)
SELECT from_product_id,
       product_id AS to_product_id,
       count(*) AS n_changeovers,
       count(DISTINCT machine_id) AS n_machines,
       avg(coalesce(planned_downtime_min, 0)) AS mean_planned_min
FROM switches LEFT JOIN ${downtime_by_run} USING (run_id)
GROUP BY ALL
