-- Output, scrap and mean measures per product id.
SELECT product_id, product_name, product_category,
       count(*) AS n_runs,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       coalesce(sum(scrap_count), 0)::BIGINT AS scrap_count,
       avg(availability) AS mean_availability,
       avg(performance) AS mean_performance,
       avg(quality) AS mean_quality,
       avg(oee) AS mean_oee
FROM ${measured_runs} LEFT JOIN products USING (product_id)
GROUP BY ALL
