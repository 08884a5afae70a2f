SELECT 'Duplicate shipment reference numbers' AS check_name, CAST((SELECT count(*) FROM (SELECT reference_number FROM shipments GROUP BY reference_number HAVING count(*) > 1) d) AS BIGINT) AS issue_count
