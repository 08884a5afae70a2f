WITH b AS (SELECT CASE WHEN payment_status = 'PAID' THEN 'PAID'
            WHEN due_date >= DATE '2026-07-16' THEN 'CURRENT'
            WHEN DATE '2026-07-16' - due_date BETWEEN 1 AND 30 THEN '1-30 DAYS'
            WHEN DATE '2026-07-16' - due_date BETWEEN 31 AND 60 THEN '31-60 DAYS'
            WHEN DATE '2026-07-16' - due_date BETWEEN 61 AND 90 THEN '61-90 DAYS'
            ELSE '90+ DAYS' END AS aging_bucket, amount FROM invoices),
g AS (SELECT aging_bucket, count(*) AS n, sum(amount) AS total, count(amount) AS priced FROM b GROUP BY aging_bucket)
SELECT aging_bucket, CAST(n AS BIGINT) AS invoice_count, CAST(total AS DECIMAL(22,2)) AS total_amount,
       CAST(CASE WHEN CAST(priced AS HUGEINT) IS NULL OR CAST(priced AS HUGEINT) = 0 OR CAST(CAST(total * 100 AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(CAST(total * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(priced AS HUGEINT)) * ((2 * abs(CAST(CAST(total * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(priced AS HUGEINT))) // (2 * abs(CAST(priced AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(16,2)) AS average_invoice_amount
FROM g
ORDER BY list_position(['PAID', 'CURRENT', '1-30 DAYS', '31-60 DAYS', '61-90 DAYS', '90+ DAYS'], aging_bucket)
