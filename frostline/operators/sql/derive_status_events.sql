SELECT 8 * shipment_id + 1 AS status_id, shipment_id, 'CREATED' AS status, (scheduled_pickup_at - INTERVAL 3 DAY) AT TIME ZONE 'UTC' AS status_time, 'Order booked.' AS notes FROM shipments WHERE (TRUE) AND scheduled_pickup_at - INTERVAL 3 DAY IS NOT NULL
UNION ALL
SELECT 8 * shipment_id + 2 AS status_id, shipment_id, 'ASSIGNED' AS status, (scheduled_pickup_at - INTERVAL 2 DAY) AT TIME ZONE 'UTC' AS status_time, 'Crew and unit set.' AS notes FROM shipments WHERE (driver_id IS NOT NULL) AND scheduled_pickup_at - INTERVAL 2 DAY IS NOT NULL
UNION ALL
SELECT 8 * shipment_id + 3 AS status_id, shipment_id, 'PICKED_UP' AS status, (actual_pickup_at) AT TIME ZONE 'UTC' AS status_time, 'Load on board.' AS notes FROM shipments WHERE (actual_pickup_at IS NOT NULL) AND actual_pickup_at IS NOT NULL
UNION ALL
SELECT 8 * shipment_id + 4 AS status_id, shipment_id, 'IN_TRANSIT' AS status, (actual_pickup_at + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS status_time, 'On the road.' AS notes FROM shipments WHERE (actual_pickup_at IS NOT NULL) AND actual_pickup_at + INTERVAL 1 HOUR IS NOT NULL
UNION ALL
SELECT 8 * shipment_id + 5 AS status_id, shipment_id, 'DELAYED' AS status, (scheduled_delivery_at + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS status_time, CASE WHEN actual_delivery_at IS NOT NULL THEN 'Arrived behind schedule.' ELSE 'Overdue, still open.' END AS notes FROM shipments WHERE (coalesce(actual_delivery_at > scheduled_delivery_at, FALSE) OR (actual_pickup_at IS NOT NULL AND actual_delivery_at IS NULL AND coalesce(scheduled_delivery_at < TIMESTAMPTZ '2026-07-01 00:00:00+00', FALSE) AND shipment_id % 7 = 0)) AND scheduled_delivery_at + INTERVAL 1 HOUR IS NOT NULL
UNION ALL
SELECT 8 * shipment_id + 6 AS status_id, shipment_id, 'DELIVERED' AS status, (actual_delivery_at) AT TIME ZONE 'UTC' AS status_time, 'Load handed over.' AS notes FROM shipments WHERE (actual_delivery_at IS NOT NULL) AND actual_delivery_at IS NOT NULL
UNION ALL
SELECT 8 * shipment_id + 7 AS status_id, shipment_id, 'CANCELLED' AS status, (scheduled_pickup_at - INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS status_time, 'Called off, nothing loaded.' AS notes FROM shipments WHERE (shipment_id % 29 = 0) AND scheduled_pickup_at - INTERVAL 1 DAY IS NOT NULL
