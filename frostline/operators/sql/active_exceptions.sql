WITH latest AS (
  SELECT shipment_id, status, status_time, status_id, notes
  FROM (SELECT h.*, row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) AS rn
        FROM shipment_status_history h) ranked
  WHERE rn = 1)
SELECT s.reference_number, c.customer_name, l.status AS latest_status, l.status_time AT TIME ZONE 'UTC' AS status_time,
       s.scheduled_delivery_at AT TIME ZONE 'UTC' AS scheduled_delivery_at,
       CAST(CASE WHEN CAST(360000000 AS HUGEINT) IS NULL OR CAST(360000000 AS HUGEINT) = 0 OR CAST(epoch_us(TIMESTAMPTZ '2026-07-16 00:00:00+00') - epoch_us(s.scheduled_delivery_at) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(epoch_us(TIMESTAMPTZ '2026-07-16 00:00:00+00') - epoch_us(s.scheduled_delivery_at) AS HUGEINT)) * sign(CAST(360000000 AS HUGEINT)) * ((2 * abs(CAST(epoch_us(TIMESTAMPTZ '2026-07-16 00:00:00+00') - epoch_us(s.scheduled_delivery_at) AS HUGEINT)) + abs(CAST(360000000 AS HUGEINT))) // (2 * abs(CAST(360000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END AS DECIMAL(12,1)) AS hours_past_scheduled_delivery,
       l.notes
FROM shipments s
JOIN latest l ON l.shipment_id = s.shipment_id
JOIN customers c ON c.customer_id = s.customer_id
WHERE s.actual_delivery_at IS NULL AND l.status IN ('DELAYED', 'IN_TRANSIT', 'PICKED_UP')
ORDER BY hours_past_scheduled_delivery DESC NULLS FIRST, s.reference_number ASC NULLS LAST, s.shipment_id
LIMIT 20
