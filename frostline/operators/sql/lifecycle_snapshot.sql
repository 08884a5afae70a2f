WITH latest AS (
  SELECT shipment_id, status, status_time, status_id, notes
  FROM (SELECT h.*, row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) AS rn
        FROM shipment_status_history h) ranked
  WHERE rn = 1),
j AS (SELECT l.status, s.actual_delivery_at, s.scheduled_pickup_at
      FROM latest l JOIN shipments s ON s.shipment_id = l.shipment_id)
SELECT CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled_shipments,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'CANCELLED' AND actual_delivery_at IS NULL) AS BIGINT) AS open_non_cancelled,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'CANCELLED' AND actual_delivery_at IS NULL
                             AND scheduled_pickup_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS BIGINT) AS historical_open
FROM j
