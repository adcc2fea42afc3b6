-- Mean oee and unplanned minutes by line and weeks since the machine's last service.
SELECT production_line,
       least((r.production_date - s.serviced_on) // 7, 8) AS weeks_since,
       count(*) AS n_runs,
       avg(oee) AS mean_oee,
       avg(coalesce(unplanned_downtime_min, 0)) AS mean_unplanned_min
FROM ${machine_history} r
LEFT JOIN ${downtime_by_run} d USING (run_id)
ASOF JOIN (
    SELECT machine_id, production_date AS serviced_on FROM downtime_events WHERE reason_id = 'D100'
) s ON s.machine_id = r.machine_id AND s.serviced_on <= r.production_date
GROUP BY ALL
