SELECT shipment_id, customer_id, actual_delivery_at AT TIME ZONE 'UTC' AS actual_delivery_at, agreed_revenue, estimated_cost FROM shipments WHERE actual_delivery_at IS NOT NULL
