-- The share of the variation in oee that lies between the levels of each factor.
WITH observed AS (
    UNPIVOT (SELECT points, machine_id, shift_id, product_id, operator_id, year_month
             FROM ${measured_runs} WHERE oee IS NOT NULL)
    ON machine_id, shift_id, product_id, operator_id, year_month INTO NAME factor VALUE level
), centred AS (
    SELECT *,
           avg(points) OVER (PARTITION BY factor) AS overall_mean,
           avg(points) OVER (PARTITION BY factor, level) AS level_mean
    FROM observed
)
SELECT factor,
       count(level) AS n_runs,
       count(DISTINCT level) AS n_levels,
       sum((level_mean - overall_mean) ** 2) / nullif(sum((points - overall_mean) ** 2), 0)
           AS explained_share
FROM unnest(['machine_id', 'shift_id', 'product_id', 'operator_id', 'year_month']) factors (factor)
LEFT JOIN centred USING (factor)
GROUP BY factor
