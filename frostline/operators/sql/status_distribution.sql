WITH latest AS (
  SELECT shipment_id, status, status_time, status_id, notes
  FROM (SELECT h.*, row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) AS rn
        FROM shipment_status_history h) ranked
  WHERE rn = 1)
SELECT l.status AS current_status, CAST(count(*) AS BIGINT) AS shipment_count
FROM latest l JOIN shipments s ON s.shipment_id = l.shipment_id
GROUP BY l.status ORDER BY l.status
