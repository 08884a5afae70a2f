SELECT i.invoice_number, s.reference_number, c.customer_name, i.amount, i.due_date,
       CAST(DATE '2026-07-16' - i.due_date AS INTEGER) AS days_overdue
FROM invoices i JOIN shipments s ON s.shipment_id = i.shipment_id JOIN customers c ON c.customer_id = s.customer_id
WHERE i.payment_status = 'OVERDUE'
ORDER BY days_overdue DESC NULLS FIRST, i.amount DESC, i.invoice_number, i.invoice_id
LIMIT 15
