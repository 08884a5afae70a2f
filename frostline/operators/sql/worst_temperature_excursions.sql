WITH r AS (SELECT DISTINCT reading_id, shipment_id, recorded_at, temperature_c, sensor_id FROM temperature_readings),
j AS (SELECT r.*, s.reference_number, s.customer_id, s.cargo_type, s.required_temperature_c,
             abs(r.temperature_c - s.required_temperature_c) AS dev
      FROM r JOIN shipments s ON s.shipment_id = r.shipment_id),
per AS (SELECT shipment_id, count(*) AS total, count(*) FILTER (WHERE dev > 3) AS exc, max(dev) AS maxdev,
               min(temperature_c) AS tmin, max(temperature_c) AS tmax
        FROM j GROUP BY shipment_id)
SELECT s.reference_number, c.customer_name, s.cargo_type, s.required_temperature_c AS target_temperature_c,
       CAST(per.total AS BIGINT) AS total_readings, CAST(per.exc AS BIGINT) AS excursion_readings,
       CAST(per.maxdev AS DECIMAL(7,2)) AS maximum_deviation_c,
       per.tmin AS minimum_temperature_c, per.tmax AS maximum_temperature_c
FROM per JOIN shipments s ON s.shipment_id = per.shipment_id
JOIN customers c ON c.customer_id = s.customer_id
WHERE per.exc > 0
ORDER BY per.maxdev DESC, per.exc DESC, s.reference_number ASC NULLS LAST, s.shipment_id
LIMIT 20
