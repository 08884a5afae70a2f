SELECT 'Temperature excursion readings (> 3 C from target)' AS exception_name, CAST((SELECT count(*) FROM (SELECT abs(r.temperature_c - s.required_temperature_c) AS dev, r.shipment_id
   FROM (SELECT DISTINCT reading_id, shipment_id, temperature_c FROM temperature_readings) r
   JOIN shipments s ON s.shipment_id = r.shipment_id) x WHERE dev > 3) AS BIGINT) AS issue_count
