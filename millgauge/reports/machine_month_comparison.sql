-- Each machine's month against the month before, the year before and its line.
WITH months AS (
    SELECT machine_id, year_month, production_line,
           date_trunc('month', production_date) AS month,
           sum(points) / count(*) / 10000 AS mean_oee
    FROM ${machine_history}
    GROUP BY ALL
)
SELECT machine_id, year_month, production_line, mean_oee,
       (SELECT mean_oee FROM months
        WHERE machine_id = m.machine_id AND month = m.month - INTERVAL 1 MONTH) AS prev_month_oee,
       (SELECT mean_oee FROM months
        WHERE machine_id = m.machine_id AND month = m.month - INTERVAL 1 YEAR) AS prev_year_oee,
       if(production_line IS NULL, NULL,
          rank() OVER (PARTITION BY production_line, month ORDER BY mean_oee DESC)) AS line_rank
FROM months m
