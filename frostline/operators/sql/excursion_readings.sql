WITH r AS (SELECT DISTINCT reading_id, shipment_id, recorded_at, temperature_c, sensor_id FROM temperature_readings)
SELECT s.reference_number, s.cargo_type, s.required_temperature_c AS target_temperature_c,
       r.temperature_c AS recorded_temperature_c,
       CAST(abs(r.temperature_c - s.required_temperature_c) AS DECIMAL(7,2)) AS deviation_c,
       r.recorded_at AT TIME ZONE 'UTC' AS recorded_at, r.sensor_id
FROM r JOIN shipments s ON s.shipment_id = r.shipment_id
WHERE abs(r.temperature_c - s.required_temperature_c) > 3
ORDER BY deviation_c DESC, r.recorded_at, s.reference_number ASC NULLS LAST, r.sensor_id, r.reading_id
LIMIT 15
