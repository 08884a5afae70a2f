SELECT shipment_id, reference_number, customer_id, scheduled_delivery_at AT TIME ZONE 'UTC' AS scheduled_delivery_at FROM shipments WHERE actual_delivery_at IS NULL
