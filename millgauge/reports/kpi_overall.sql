-- The plant's measures as run means and as ratios of sums.
SELECT count(*) AS n_runs,
       count(oee) AS n_scored,
       avg(availability) AS mean_availability,
       avg(performance) AS mean_performance,
       avg(quality) AS mean_quality,
       avg(oee) AS mean_oee,
       sum(run_time_min) FILTER (planned_time_min IS NOT NULL)
           / nullif(sum(planned_time_min) FILTER (run_time_min IS NOT NULL), 0)
           AS weighted_availability,
       if(bool_or(is_paced),
          least(1, sum(total_count * ideal_cycle_time_sec) FILTER (is_paced)
                       / sum(run_time_min * 60) FILTER (is_paced)),
          NULL) AS weighted_performance,
       sum(good_count) FILTER (total_count IS NOT NULL)
           / nullif(sum(total_count) FILTER (good_count IS NOT NULL), 0) AS weighted_quality,
       weighted_availability * weighted_performance * weighted_quality AS weighted_oee
FROM (
    SELECT *, total_count IS NOT NULL AND ideal_cycle_time_sec > 0 AND run_time_min > 0 AS is_paced
    FROM ${measured_runs}
)
