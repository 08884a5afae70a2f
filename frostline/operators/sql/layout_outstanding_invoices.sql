SELECT invoice_id, shipment_id, due_date, amount, payment_status FROM invoices WHERE payment_status IN ('PENDING', 'OVERDUE')
