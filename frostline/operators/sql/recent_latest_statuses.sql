WITH latest AS (
  SELECT shipment_id, status, status_time, status_id, notes
  FROM (SELECT h.*, row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) AS rn
        FROM shipment_status_history h) ranked
  WHERE rn = 1)
SELECT s.reference_number, l.status AS latest_status, l.status_time AT TIME ZONE 'UTC' AS status_time, s.actual_delivery_at AT TIME ZONE 'UTC' AS actual_delivery_at
FROM latest l JOIN shipments s ON s.shipment_id = l.shipment_id
ORDER BY l.status_time DESC, s.reference_number ASC NULLS LAST, s.shipment_id
LIMIT 20
