SELECT status_id, CAST(row_number() OVER (ORDER BY created_at, status_id) AS BIGINT) AS seq
FROM shipment_status_history
