WITH monthly AS (
  SELECT CAST(date_trunc('month', actual_delivery_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month, count(*) AS n,
         sum(agreed_revenue) AS revenue, sum(agreed_revenue - estimated_cost) AS margin
  FROM shipments WHERE actual_delivery_at IS NOT NULL GROUP BY 1),
w AS (SELECT *,
        sum(n) OVER f AS n3, sum(revenue) OVER f AS revenue3, count(*) OVER f AS k
      FROM monthly
      WINDOW f AS (ORDER BY delivery_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT delivery_month, CAST(n AS BIGINT) AS delivered_shipments,
       CAST(revenue AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(CASE WHEN CAST(k AS HUGEINT) IS NULL OR CAST(k AS HUGEINT) = 0 OR CAST(100 * n3 AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(100 * n3 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST(100 * n3 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS rolling_3_month_shipments,
       CAST(CASE WHEN CAST(k AS HUGEINT) IS NULL OR CAST(k AS HUGEINT) = 0 OR CAST(CAST(revenue3 * 100 AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(CAST(revenue3 * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST(CAST(revenue3 * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS rolling_3_month_revenue
FROM w
ORDER BY delivery_month
