SELECT 'Duplicate sensor readings' AS check_name, CAST((SELECT count(*) FROM (
     SELECT shipment_id, sensor_id, recorded_at FROM (SELECT DISTINCT reading_id, shipment_id, sensor_id, recorded_at FROM temperature_readings) r
     GROUP BY shipment_id, sensor_id, recorded_at HAVING count(*) > 1) d) AS BIGINT) AS issue_count
