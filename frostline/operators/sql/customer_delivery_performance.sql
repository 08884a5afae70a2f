SELECT c.customer_id, c.customer_name,
       CAST(coalesce(p.n, 0) AS BIGINT) AS shipment_count,
       CAST(coalesce(p.delivered, 0) AS BIGINT) AS delivered_count,
       CAST(coalesce(p.late, 0) AS BIGINT) AS late_count,
       CAST(CASE WHEN CAST(p.delivered AS HUGEINT) IS NULL OR CAST(p.delivered AS HUGEINT) = 0 OR CAST(10000 * CAST(p.on_time AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(p.on_time AS HUGEINT) AS HUGEINT)) * sign(CAST(p.delivered AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(p.on_time AS HUGEINT) AS HUGEINT)) + abs(CAST(p.delivered AS HUGEINT))) // (2 * abs(CAST(p.delivered AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_pct,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS delivered_revenue
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS delivered,
                  count(*) FILTER (WHERE actual_delivery_at > scheduled_delivery_at) AS late, count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS on_time,
                  sum(agreed_revenue) FILTER (WHERE actual_delivery_at IS NOT NULL) AS revenue
           FROM shipments GROUP BY customer_id) p ON p.customer_id = c.customer_id
