SELECT 'Late completed deliveries' AS exception_name, CAST((SELECT count(*) FROM shipments WHERE actual_delivery_at > scheduled_delivery_at) AS BIGINT) AS issue_count
