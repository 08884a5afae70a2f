WITH latest AS (
  SELECT shipment_id, status, status_time, status_id, notes
  FROM (SELECT h.*, row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) AS rn
        FROM shipment_status_history h) ranked
  WHERE rn = 1),
ids AS (SELECT l.shipment_id FROM latest l WHERE l.status = 'CANCELLED'
        AND EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = l.shipment_id)),
refusal AS (SELECT EXISTS (SELECT 1 FROM invoices i WHERE i.shipment_id IN (SELECT shipment_id FROM ids)) AS refused),
counts AS (
  SELECT 'shipments' AS table_name, count(*) AS total, count(*) FILTER (WHERE shipment_id IN (SELECT shipment_id FROM ids)) AS hits FROM shipments
  UNION ALL SELECT 'shipment_status_history', count(*), count(*) FILTER (WHERE shipment_id IN (SELECT shipment_id FROM ids)) FROM shipment_status_history
  UNION ALL SELECT 'temperature_readings', count(*), count(*) FILTER (WHERE shipment_id IN (SELECT shipment_id FROM ids)) FROM temperature_readings)
SELECT table_name,
       CAST(CASE WHEN refused THEN 0 ELSE hits END AS BIGINT) AS rows_removed,
       CAST(total - CASE WHEN refused THEN 0 ELSE hits END AS BIGINT) AS rows_remaining,
       refused
FROM counts CROSS JOIN refusal
