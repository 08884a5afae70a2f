SELECT actual_delivery_at AT TIME ZONE 'UTC' AS actual_delivery_at, agreed_revenue, estimated_cost
FROM shipments
WHERE customer_id = 42 AND actual_delivery_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
ORDER BY actual_delivery_at
