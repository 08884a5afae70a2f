WITH per AS (
  SELECT origin_location_id AS o, destination_location_id AS d, CAST(date_trunc('month', actual_delivery_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month,
         count(*) AS n, count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS on_time, sum(agreed_revenue) AS revenue
  FROM shipments WHERE actual_delivery_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT per.o AS origin_location_id, per.d AS destination_location_id,
       lo.city || ', ' || lo.province_state AS origin, ld.city || ', ' || ld.province_state AS destination,
       per.delivery_month, CAST(per.n AS BIGINT) AS delivered_shipments,
       CAST(CASE WHEN CAST(per.n AS HUGEINT) IS NULL OR CAST(per.n AS HUGEINT) = 0 OR CAST(10000 * CAST(per.on_time AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(per.on_time AS HUGEINT) AS HUGEINT)) * sign(CAST(per.n AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(per.on_time AS HUGEINT) AS HUGEINT)) + abs(CAST(per.n AS HUGEINT))) // (2 * abs(CAST(per.n AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_pct,
       CAST(per.revenue AS DECIMAL(22,2)) AS delivered_revenue
FROM per JOIN locations lo ON lo.location_id = per.o JOIN locations ld ON ld.location_id = per.d
ORDER BY per.delivery_month, per.o, per.d
