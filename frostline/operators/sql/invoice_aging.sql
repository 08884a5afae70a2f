SELECT invoice_id, invoice_number, shipment_id, amount, payment_status, due_date,
       DATE '2026-07-16' AS as_of_date,
       CASE WHEN payment_status = 'PAID' THEN 'PAID'
            WHEN due_date >= DATE '2026-07-16' THEN 'CURRENT'
            WHEN DATE '2026-07-16' - due_date BETWEEN 1 AND 30 THEN '1-30 DAYS'
            WHEN DATE '2026-07-16' - due_date BETWEEN 31 AND 60 THEN '31-60 DAYS'
            WHEN DATE '2026-07-16' - due_date BETWEEN 61 AND 90 THEN '61-90 DAYS'
            ELSE '90+ DAYS' END AS aging_bucket
FROM invoices
