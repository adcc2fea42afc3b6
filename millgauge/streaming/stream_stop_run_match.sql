-- Stop rows paired with the rows of their run that were exported within 24 hours.
SELECT event_id, run_id, reason_id, duration_min, product_id, operator_id, shift_id,
       e.exported_at AS stop_exported_at,
       r.exported_at AS run_exported_at
FROM downtime_events e JOIN production_runs r USING (run_id)
WHERE abs(epoch_us(e.exported_at) - epoch_us(r.exported_at)) <= 24 * 3600000000
