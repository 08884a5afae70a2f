WITH lags AS (
SELECT 'shipment_status_history' AS source_table, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       epoch_us(created_at) - epoch_us(status_time) AS lag
FROM (SELECT DISTINCT status_id, status_time, created_at FROM shipment_status_history) x
WHERE created_at IS NOT NULL AND status_time IS NOT NULL
UNION ALL
SELECT 'temperature_readings' AS source_table, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       epoch_us(created_at) - epoch_us(recorded_at) AS lag
FROM (SELECT DISTINCT reading_id, recorded_at, created_at FROM temperature_readings) x
WHERE created_at IS NOT NULL AND recorded_at IS NOT NULL),
g AS (SELECT source_table, arrival_date, count(*) AS arrivals, count(*) FILTER (WHERE lag > 3600000000) AS late,
             sum(lag) AS total, max(lag) AS longest
      FROM lags GROUP BY source_table, arrival_date)
SELECT source_table, arrival_date, CAST(arrivals AS BIGINT) AS arrivals, CAST(late AS BIGINT) AS late_arrivals,
       CAST(CASE WHEN CAST(arrivals * 36000000 AS HUGEINT) IS NULL OR CAST(arrivals * 36000000 AS HUGEINT) = 0 OR CAST(total AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(total AS HUGEINT)) * sign(CAST(arrivals * 36000000 AS HUGEINT)) * ((2 * abs(CAST(total AS HUGEINT)) + abs(CAST(arrivals * 36000000 AS HUGEINT))) // (2 * abs(CAST(arrivals * 36000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS mean_lag_hours,
       CAST(CASE WHEN CAST(36000000 AS HUGEINT) IS NULL OR CAST(36000000 AS HUGEINT) = 0 OR CAST(longest AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(longest AS HUGEINT)) * sign(CAST(36000000 AS HUGEINT)) * ((2 * abs(CAST(longest AS HUGEINT)) + abs(CAST(36000000 AS HUGEINT))) // (2 * abs(CAST(36000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS max_lag_hours
FROM g
ORDER BY source_table, arrival_date
