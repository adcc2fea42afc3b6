-- Every stop row, without its arrival time.
SELECT event_id, run_id, machine_id, reason_id, production_date, duration_min
FROM downtime_events
