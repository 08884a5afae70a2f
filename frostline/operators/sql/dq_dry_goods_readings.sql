SELECT 'Dry-goods shipments contain temperature readings' AS check_name, CAST((SELECT count(*) FROM shipments s
   WHERE s.required_temperature_c IS NULL AND EXISTS (SELECT 1 FROM temperature_readings r WHERE r.shipment_id = s.shipment_id)) AS BIGINT) AS issue_count
