SELECT 'Invoice amount differs from shipment revenue' AS check_name, CAST((SELECT count(*) FROM invoices i JOIN shipments s ON s.shipment_id = i.shipment_id
   WHERE abs(i.amount - s.agreed_revenue) > 0.01) AS BIGINT) AS issue_count
