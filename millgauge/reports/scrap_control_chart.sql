-- Runs above the three-sigma scrap limit of their machine and product.
SELECT *,
       avg(scrap_rate) OVER process AS center_rate,
       avg(scrap_rate) OVER process + 3 * stddev_samp(scrap_rate) OVER process AS upper_limit
FROM (
    SELECT run_id, production_date, machine_id, product_id, scrap_count / total_count AS scrap_rate
    FROM production_runs
    WHERE machine_id IS NOT NULL AND product_id IS NOT NULL
        AND total_count > 0 AND scrap_count BETWEEN 0 AND total_count
)
WINDOW process AS (PARTITION BY machine_id, product_id)
QUALIFY count(*) OVER process >= 20
    AND scrap_rate > upper_limit AND scrap_rate > min(scrap_rate) OVER process
