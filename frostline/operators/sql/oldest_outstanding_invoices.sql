SELECT shipment_id, due_date, amount, payment_status
FROM invoices
WHERE payment_status IN ('PENDING', 'OVERDUE') AND due_date < DATE '2025-04-01'
ORDER BY due_date, shipment_id, invoice_id
LIMIT 50
