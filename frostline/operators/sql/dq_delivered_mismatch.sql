SELECT 'Delivered timestamp and DELIVERED event disagree' AS check_name, CAST((SELECT count(*) FROM shipments s
   WHERE (s.actual_delivery_at IS NOT NULL) <> EXISTS (SELECT 1 FROM shipment_status_history h WHERE h.shipment_id = s.shipment_id AND h.status = 'DELIVERED')) AS BIGINT) AS issue_count
