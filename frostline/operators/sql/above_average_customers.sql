WITH per AS (
  SELECT s.customer_id, count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS delivered,
         sum(agreed_revenue) FILTER (WHERE actual_delivery_at IS NOT NULL) AS revenue
  FROM shipments s JOIN customers c ON c.customer_id = s.customer_id GROUP BY s.customer_id),
stats AS (SELECT sum(CAST(revenue * 100 AS HUGEINT)) AS total, count(revenue) AS k FROM per)
SELECT per.customer_id, c.customer_name, CAST(per.delivered AS BIGINT) AS delivered_shipments,
       CAST(per.revenue AS DECIMAL(22,2)) AS lifetime_revenue,
       CAST(CASE WHEN CAST(stats.k AS HUGEINT) IS NULL OR CAST(stats.k AS HUGEINT) = 0 OR CAST(CAST(per.revenue * 100 AS HUGEINT) * stats.k - stats.total AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(CAST(per.revenue * 100 AS HUGEINT) * stats.k - stats.total AS HUGEINT)) * sign(CAST(stats.k AS HUGEINT)) * ((2 * abs(CAST(CAST(per.revenue * 100 AS HUGEINT) * stats.k - stats.total AS HUGEINT)) + abs(CAST(stats.k AS HUGEINT))) // (2 * abs(CAST(stats.k AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(23,2)) AS revenue_above_average
FROM per JOIN customers c ON c.customer_id = per.customer_id CROSS JOIN stats
WHERE CAST(per.revenue * 100 AS HUGEINT) * stats.k > stats.total
ORDER BY per.revenue DESC, per.customer_id
LIMIT 20
