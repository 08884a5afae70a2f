SELECT 'Overdue invoices' AS exception_name, CAST((SELECT count(*) FROM invoices WHERE payment_status = 'OVERDUE') AS BIGINT) AS issue_count
