SELECT status_id, shipment_id, status, status_time AT TIME ZONE 'UTC' AS status_time, notes, created_at AT TIME ZONE 'UTC' AS created_at FROM shipment_status_history
