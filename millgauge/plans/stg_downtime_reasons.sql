-- The list of stop reasons, unchanged.
FROM downtime_reasons
