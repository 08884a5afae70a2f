SELECT 'Delivered shipments missing invoices' AS check_name, CAST((SELECT count(*) FROM shipments s
   WHERE s.actual_delivery_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.shipment_id = s.shipment_id)) AS BIGINT) AS issue_count
