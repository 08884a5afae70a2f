SELECT 'Currently unassigned, non-cancelled shipments' AS exception_name, CAST((SELECT count(*) FROM shipments s WHERE s.driver_id IS NULL
   AND NOT EXISTS (SELECT 1 FROM shipment_status_history h WHERE h.shipment_id = s.shipment_id AND h.status = 'CANCELLED')) AS BIGINT) AS issue_count
