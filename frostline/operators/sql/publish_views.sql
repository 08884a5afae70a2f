WITH latest AS (
  SELECT shipment_id, status, status_time, status_id, notes
  FROM (SELECT h.*, row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) AS rn
        FROM shipment_status_history h) ranked
  WHERE rn = 1)
SELECT 'vw_shipment_current_status' AS view_name,
       CAST((SELECT count(*) FROM latest l JOIN shipments s ON s.shipment_id = l.shipment_id) AS BIGINT) AS row_count
UNION ALL SELECT 'vw_customer_delivery_performance', CAST((SELECT count(*) FROM customers) AS BIGINT)
UNION ALL SELECT 'vw_invoice_aging', CAST((SELECT count(*) FROM invoices) AS BIGINT)
