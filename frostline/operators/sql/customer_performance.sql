WITH per AS (
  SELECT customer_id, count(*) AS shipment_count,
         count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS delivered_count,
         count(*) FILTER (WHERE actual_delivery_at > scheduled_delivery_at) AS late_count,
         count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS on_time,
         sum(agreed_revenue) FILTER (WHERE actual_delivery_at IS NOT NULL) AS revenue,
         sum(agreed_revenue - estimated_cost) FILTER (WHERE actual_delivery_at IS NOT NULL) AS margin
  FROM shipments WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.customer_name,
       CAST(p.shipment_count AS BIGINT) AS shipment_count,
       CAST(p.delivered_count AS BIGINT) AS delivered_count,
       CAST(p.late_count AS BIGINT) AS late_delivery_count,
       CAST(CASE WHEN CAST(p.delivered_count AS HUGEINT) IS NULL OR CAST(p.delivered_count AS HUGEINT) = 0 OR CAST(10000 * CAST(p.on_time AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(p.on_time AS HUGEINT) AS HUGEINT)) * sign(CAST(p.delivered_count AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(p.on_time AS HUGEINT) AS HUGEINT)) + abs(CAST(p.delivered_count AS HUGEINT))) // (2 * abs(CAST(p.delivered_count AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_pct,
       CAST(p.revenue AS DECIMAL(22,2)) AS delivered_revenue,
       CAST(p.margin AS DECIMAL(23,2)) AS estimated_margin
FROM per p JOIN customers c ON c.customer_id = p.customer_id
ORDER BY p.revenue DESC NULLS LAST, c.customer_id
LIMIT 15
