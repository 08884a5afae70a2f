SELECT 'Invalid scheduled or actual timelines' AS check_name, CAST((SELECT count(*) FROM shipments WHERE scheduled_delivery_at <= scheduled_pickup_at
   OR (actual_pickup_at IS NOT NULL AND actual_delivery_at IS NOT NULL AND actual_delivery_at < actual_pickup_at)) AS BIGINT) AS issue_count
