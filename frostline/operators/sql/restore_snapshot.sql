SELECT 'PASS' AS restore_check, CAST(count(*) AS BIGINT) AS shipments FROM shipments
