-- The declared columns of every stop row.
SELECT * EXCLUDE (exported_at) FROM downtime_events
