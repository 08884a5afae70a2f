SELECT 'Payment status and paid timestamp disagree' AS check_name, CAST((SELECT count(*) FROM invoices
   WHERE (payment_status = 'PAID' AND paid_at IS NULL) OR (payment_status <> 'PAID' AND paid_at IS NOT NULL)) AS BIGINT) AS issue_count
