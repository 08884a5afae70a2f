WITH r AS (SELECT DISTINCT reading_id, shipment_id, sensor_id, recorded_at, temperature_c FROM temperature_readings),
j AS (SELECT r.*, abs(r.temperature_c - s.required_temperature_c) AS dev
      FROM r JOIN shipments s ON s.shipment_id = r.shipment_id),
n AS (SELECT *, row_number() OVER (PARTITION BY shipment_id, sensor_id ORDER BY recorded_at, reading_id) AS k FROM j),
e AS (SELECT *, k - row_number() OVER (PARTITION BY shipment_id, sensor_id ORDER BY recorded_at, reading_id) AS island
      FROM n WHERE dev > 3),
g AS (SELECT shipment_id, sensor_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
             count(*) AS n, max(dev) AS peak
      FROM e GROUP BY shipment_id, sensor_id, island)
SELECT shipment_id, sensor_id, started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at,
       CAST(CASE WHEN CAST(36000000 AS HUGEINT) IS NULL OR CAST(36000000 AS HUGEINT) = 0 OR CAST(epoch_us(ended_at) - epoch_us(started_at) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(epoch_us(ended_at) - epoch_us(started_at) AS HUGEINT)) * sign(CAST(36000000 AS HUGEINT)) * ((2 * abs(CAST(epoch_us(ended_at) - epoch_us(started_at) AS HUGEINT)) + abs(CAST(36000000 AS HUGEINT))) // (2 * abs(CAST(36000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS duration_hours,
       CAST(n AS BIGINT) AS excursion_readings, CAST(peak AS DECIMAL(7,2)) AS peak_deviation_c
FROM g
ORDER BY shipment_id, sensor_id, started_at
