SELECT 'Invoices attached to undelivered shipments' AS check_name, CAST((SELECT count(*) FROM invoices i JOIN shipments s ON s.shipment_id = i.shipment_id
   WHERE s.actual_delivery_at IS NULL) AS BIGINT) AS issue_count
