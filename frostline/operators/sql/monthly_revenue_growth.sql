WITH monthly AS (
  SELECT CAST(date_trunc('month', actual_delivery_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month, count(*) AS n,
         sum(agreed_revenue) AS revenue, sum(agreed_revenue - estimated_cost) AS margin
  FROM shipments WHERE actual_delivery_at IS NOT NULL GROUP BY 1),
g AS (SELECT *, lag(revenue) OVER (ORDER BY delivery_month) AS prev FROM monthly)
SELECT delivery_month, CAST(n AS BIGINT) AS delivered_shipments,
       CAST(revenue AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(margin AS DECIMAL(23,2)) AS monthly_margin,
       CAST(prev AS DECIMAL(22,2)) AS previous_month_revenue,
       CAST(CASE WHEN CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT) IS NULL OR CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT) = 0 OR CAST(10000 * (CAST(revenue * 100 AS HUGEINT) - CAST(prev * 100 AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * (CAST(revenue * 100 AS HUGEINT) - CAST(prev * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * (CAST(revenue * 100 AS HUGEINT) - CAST(prev * 100 AS HUGEINT)) AS HUGEINT)) + abs(CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS revenue_growth_pct
FROM g
ORDER BY delivery_month
