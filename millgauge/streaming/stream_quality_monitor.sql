-- Faulty and clean stop rows per UTC day of arrival.
WITH judged AS (
    SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_date,
           event_id IS NULL AS null_id,
           e.machine_id IS NOT NULL AND m.machine_id IS NULL AS unknown_machine,
           e.reason_id IS NOT NULL AND r.reason_id IS NULL AS unknown_reason,
           coalesce(duration_min, 0) < 1 AS bad_duration
    FROM downtime_events e
    LEFT JOIN machines m ON m.machine_id = e.machine_id
    LEFT JOIN downtime_reasons r ON r.reason_id = e.reason_id
)
SELECT export_date,
       count(*) AS n_rows,
       count(*) FILTER (null_id) AS n_null_id,
       count(*) FILTER (unknown_machine) AS n_unknown_machine,
       count(*) FILTER (unknown_reason) AS n_unknown_reason,
       count(*) FILTER (bad_duration) AS n_bad_duration,
       count(*) FILTER (NOT (null_id OR unknown_machine OR unknown_reason OR bad_duration))
           AS n_clean
FROM judged
GROUP BY export_date
