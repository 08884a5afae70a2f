SELECT 'Missing required shipment values' AS check_name, CAST((SELECT count(*) FROM shipments WHERE reference_number IS NULL OR customer_id IS NULL
   OR origin_location_id IS NULL OR destination_location_id IS NULL OR scheduled_pickup_at IS NULL
   OR scheduled_delivery_at IS NULL OR cargo_type IS NULL) AS BIGINT) AS issue_count
