WITH per AS (
  SELECT driver_id, count(*) AS n, count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS on_time,
         sum(epoch_us(actual_delivery_at) - epoch_us(actual_pickup_at)) AS us,
         count(actual_pickup_at) AS timed, sum(agreed_revenue) AS revenue
  FROM shipments WHERE actual_delivery_at IS NOT NULL AND driver_id IS NOT NULL GROUP BY driver_id),
j AS (
  SELECT d.driver_id, d.first_name || ' ' || d.last_name AS driver_name, per.n, per.on_time,
         CAST(CASE WHEN CAST(per.n AS HUGEINT) IS NULL OR CAST(per.n AS HUGEINT) = 0 OR CAST(10000 * CAST(per.on_time AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(per.on_time AS HUGEINT) AS HUGEINT)) * sign(CAST(per.n AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(per.on_time AS HUGEINT) AS HUGEINT)) + abs(CAST(per.n AS HUGEINT))) // (2 * abs(CAST(per.n AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_pct,
         CAST(CASE WHEN CAST(per.timed * 36000000 AS HUGEINT) IS NULL OR CAST(per.timed * 36000000 AS HUGEINT) = 0 OR CAST(per.us AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(per.us AS HUGEINT)) * sign(CAST(per.timed * 36000000 AS HUGEINT)) * ((2 * abs(CAST(per.us AS HUGEINT)) + abs(CAST(per.timed * 36000000 AS HUGEINT))) // (2 * abs(CAST(per.timed * 36000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(16,2)) AS average_transit_hours,
         per.revenue
  FROM per JOIN drivers d ON d.driver_id = per.driver_id)
SELECT CAST(row_number() OVER (ORDER BY on_time_pct DESC, n DESC, driver_id) AS INTEGER) AS performance_rank,
       driver_id, driver_name, CAST(n AS BIGINT) AS delivered_shipments, CAST(on_time AS BIGINT) AS on_time_deliveries,
       on_time_pct, average_transit_hours, CAST(revenue AS DECIMAL(22,2)) AS delivered_revenue
FROM j
ORDER BY performance_rank
LIMIT 15
