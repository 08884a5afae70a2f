WITH d AS (
  SELECT row_number() OVER (ORDER BY shipment_id) AS invoice_id, shipment_id,
         CAST(actual_delivery_at AT TIME ZONE 'UTC' AS DATE) AS day, agreed_revenue
  FROM shipments WHERE actual_delivery_at IS NOT NULL)
SELECT CAST(invoice_id AS BIGINT) AS invoice_id, 'INV-' || printf('%07d', invoice_id) AS invoice_number, shipment_id,
       CAST(day + 1 AS DATE) AS invoice_date, CAST(day + 31 AS DATE) AS due_date, agreed_revenue AS amount,
       CASE WHEN shipment_id % 10 < 7 THEN 'PAID' WHEN day + 31 < DATE '2026-07-16' THEN 'OVERDUE' ELSE 'PENDING' END AS payment_status,
       CASE WHEN shipment_id % 10 < 7
            THEN (timezone('UTC', CAST(day + 1 AS TIMESTAMP)) + to_days(CAST(5 + shipment_id % 20 AS INTEGER))) AT TIME ZONE 'UTC' END AS paid_at
FROM d
