WITH unbilled AS (SELECT *, (actual_delivery_at AT TIME ZONE 'UTC')::DATE + 1 AS dated,
                         (SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY shipment_id) AS id
                  FROM shipments WHERE actual_delivery_at IS NOT NULL AND agreed_revenue >= 0
                    AND shipment_id NOT IN (SELECT shipment_id FROM invoices WHERE shipment_id IS NOT NULL))
SELECT id AS invoice_id, 'INV-' || repeat('0', greatest(0, 7 - length(id::VARCHAR))) || id AS invoice_number, shipment_id, dated AS invoice_date,
       dated + 31 AS due_date, agreed_revenue AS amount, CASE WHEN dated + 31 < DATE '2026-07-16' THEN 'OVERDUE' ELSE 'PENDING' END AS payment_status
FROM unbilled
