SELECT shipment_id, reference_number, customer_id, scheduled_delivery_at AT TIME ZONE 'UTC' AS scheduled_delivery_at
FROM shipments
WHERE actual_delivery_at IS NULL AND scheduled_delivery_at < TIMESTAMPTZ '2026-07-16 00:00:00+00'
ORDER BY scheduled_delivery_at, shipment_id
LIMIT 50
