SELECT 16 * s.shipment_id + g.n AS reading_id, s.shipment_id,
       (s.actual_pickup_at + to_microseconds(CAST(CASE WHEN CAST(16 AS HUGEINT) IS NULL OR CAST(16 AS HUGEINT) = 0 OR CAST((epoch_us(s.scheduled_delivery_at) - epoch_us(s.actual_pickup_at)) * g.n AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST((epoch_us(s.scheduled_delivery_at) - epoch_us(s.actual_pickup_at)) * g.n AS HUGEINT)) * sign(CAST(16 AS HUGEINT)) * ((2 * abs(CAST((epoch_us(s.scheduled_delivery_at) - epoch_us(s.actual_pickup_at)) * g.n AS HUGEINT)) + abs(CAST(16 AS HUGEINT))) // (2 * abs(CAST(16 AS HUGEINT)))) AS DECIMAL(38,0)) * 1 END AS BIGINT))) AT TIME ZONE 'UTC' AS recorded_at,
       TRY_CAST(s.required_temperature_c + CAST((s.shipment_id * g.n) % 31 - 15 AS DECIMAL(18,0)) * 0.1
                + CASE WHEN (s.shipment_id + g.n) % 97 = 0 THEN 8 ELSE 0 END AS DECIMAL(5,2)) AS temperature_c,
       CASE WHEN s.vehicle_id IS NOT NULL THEN 'SNS-' || printf('%04d', s.vehicle_id) END AS sensor_id
FROM shipments s CROSS JOIN generate_series(1, 15) AS g(n)
WHERE s.required_temperature_c IS NOT NULL AND s.actual_pickup_at IS NOT NULL
