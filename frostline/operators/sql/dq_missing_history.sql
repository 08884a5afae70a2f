SELECT 'Shipments missing all status history' AS check_name, CAST((SELECT count(*) FROM shipments s
   WHERE NOT EXISTS (SELECT 1 FROM shipment_status_history h WHERE h.shipment_id = s.shipment_id)) AS BIGINT) AS issue_count
