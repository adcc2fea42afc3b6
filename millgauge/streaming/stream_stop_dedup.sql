-- Each distinct identified stop once.
SELECT DISTINCT * FROM ${stg_downtime_events} WHERE event_id IS NOT NULL
