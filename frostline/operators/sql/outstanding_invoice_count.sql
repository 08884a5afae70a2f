SELECT 'Outstanding invoice count' AS exception_name, CAST((SELECT count(*) FROM invoices WHERE payment_status IN ('PENDING', 'OVERDUE')) AS BIGINT) AS issue_count
