WITH cust AS (
  SELECT CAST(CASE WHEN CAST(count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS HUGEINT) IS NULL OR CAST(count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS HUGEINT) = 0 OR CAST(10000 * CAST(count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS HUGEINT) AS HUGEINT)) * sign(CAST(count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS HUGEINT) AS HUGEINT)) + abs(CAST(count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS HUGEINT))) // (2 * abs(CAST(count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS rate
  FROM shipments GROUP BY customer_id),
drv AS (
  SELECT CAST(CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(10000 * CAST(count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS HUGEINT) AS HUGEINT)) * sign(CAST(count(*) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS HUGEINT) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS rate
  FROM shipments WHERE actual_delivery_at IS NOT NULL GROUP BY driver_id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cust WHERE rate IN (0, 100)) AS extreme_customer_rates,
       (SELECT CAST(count(*) AS BIGINT) FROM drv WHERE rate IN (0, 100)) AS extreme_driver_rates
