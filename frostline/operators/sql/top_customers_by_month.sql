WITH per AS (
  SELECT CAST(date_trunc('month', actual_delivery_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month, s.customer_id, count(*) AS n, sum(agreed_revenue) AS revenue
  FROM shipments s JOIN customers c ON c.customer_id = s.customer_id
  WHERE actual_delivery_at IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY delivery_month ORDER BY revenue DESC) AS r FROM per)
SELECT ranked.delivery_month, CAST(ranked.r AS INTEGER) AS revenue_rank, ranked.customer_id, c.customer_name,
       CAST(ranked.n AS BIGINT) AS delivered_shipments, CAST(ranked.revenue AS DECIMAL(22,2)) AS monthly_revenue
FROM ranked JOIN customers c ON c.customer_id = ranked.customer_id
WHERE ranked.r <= 3
ORDER BY ranked.delivery_month DESC, ranked.r, ranked.customer_id
LIMIT 36
