WITH lanes AS (
  SELECT origin_location_id AS o, destination_location_id AS d, count(*) AS n,
         sum(weight_kg) AS w, count(weight_kg) AS wn,
         sum(agreed_revenue) AS revenue, sum(agreed_revenue - estimated_cost) AS margin,
         count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS on_time,
         count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS delivered
  FROM shipments GROUP BY origin_location_id, destination_location_id)
SELECT lo.city || ', ' || lo.province_state AS origin,
       ld.city || ', ' || ld.province_state AS destination,
       CAST(lanes.n AS BIGINT) AS shipment_count,
       CAST(CASE WHEN CAST(lanes.wn AS HUGEINT) IS NULL OR CAST(lanes.wn AS HUGEINT) = 0 OR CAST(CAST(lanes.w * 100 AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(CAST(lanes.w * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(lanes.wn AS HUGEINT)) * ((2 * abs(CAST(CAST(lanes.w * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(lanes.wn AS HUGEINT))) // (2 * abs(CAST(lanes.wn AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(14,2)) AS average_weight_kg,
       CAST(lanes.revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(lanes.margin AS DECIMAL(23,2)) AS estimated_margin,
       CAST(CASE WHEN CAST(lanes.delivered AS HUGEINT) IS NULL OR CAST(lanes.delivered AS HUGEINT) = 0 OR CAST(10000 * CAST(lanes.on_time AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(lanes.on_time AS HUGEINT) AS HUGEINT)) * sign(CAST(lanes.delivered AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(lanes.on_time AS HUGEINT) AS HUGEINT)) + abs(CAST(lanes.delivered AS HUGEINT))) // (2 * abs(CAST(lanes.delivered AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_pct
FROM lanes
JOIN locations lo ON lo.location_id = lanes.o
JOIN locations ld ON ld.location_id = lanes.d
ORDER BY lanes.n DESC, lanes.revenue DESC, lanes.o, lanes.d
LIMIT 15
