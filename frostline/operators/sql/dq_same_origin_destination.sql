SELECT 'Origin and destination are identical' AS check_name, CAST((SELECT count(*) FROM shipments WHERE origin_location_id = destination_location_id) AS BIGINT) AS issue_count
