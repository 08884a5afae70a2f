SELECT exception_name, issue_count, 'REVIEW' AS result FROM (SELECT 'Late completed deliveries' AS exception_name, CAST((SELECT count(*) FROM shipments WHERE actual_delivery_at > scheduled_delivery_at) AS BIGINT) AS issue_count
UNION ALL
SELECT 'Currently unassigned, non-cancelled shipments' AS exception_name, CAST((SELECT count(*) FROM shipments s WHERE s.driver_id IS NULL
   AND NOT EXISTS (SELECT 1 FROM shipment_status_history h WHERE h.shipment_id = s.shipment_id AND h.status = 'CANCELLED')) AS BIGINT) AS issue_count
UNION ALL
SELECT 'Temperature excursion readings (> 3 C from target)' AS exception_name, CAST((SELECT count(*) FROM (SELECT abs(r.temperature_c - s.required_temperature_c) AS dev, r.shipment_id
   FROM (SELECT DISTINCT reading_id, shipment_id, temperature_c FROM temperature_readings) r
   JOIN shipments s ON s.shipment_id = r.shipment_id) x WHERE dev > 3) AS BIGINT) AS issue_count
UNION ALL
SELECT 'Shipments with at least one temperature excursion' AS exception_name, CAST((SELECT count(DISTINCT shipment_id) FROM (SELECT abs(r.temperature_c - s.required_temperature_c) AS dev, r.shipment_id
   FROM (SELECT DISTINCT reading_id, shipment_id, temperature_c FROM temperature_readings) r
   JOIN shipments s ON s.shipment_id = r.shipment_id) x WHERE dev > 3) AS BIGINT) AS issue_count
UNION ALL
SELECT 'Overdue invoices' AS exception_name, CAST((SELECT count(*) FROM invoices WHERE payment_status = 'OVERDUE') AS BIGINT) AS issue_count
UNION ALL
SELECT 'Outstanding invoice count' AS exception_name, CAST((SELECT count(*) FROM invoices WHERE payment_status IN ('PENDING', 'OVERDUE')) AS BIGINT) AS issue_count) e
ORDER BY issue_count DESC, exception_name
