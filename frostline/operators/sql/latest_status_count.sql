SELECT CAST(count(DISTINCT shipment_id) AS BIGINT) AS latest_status_count FROM shipment_status_history
