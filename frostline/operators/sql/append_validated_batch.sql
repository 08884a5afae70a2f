WITH batch AS (SELECT * FROM shipment_status_history WHERE NOT coalesce(created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00', FALSE)),
stored AS (SELECT * FROM shipment_status_history WHERE coalesce(created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00', FALSE))
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_id_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM batch WHERE status_id IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_shipment_id_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM batch WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM batch WHERE status IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_time_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM batch WHERE status_time IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_created_at_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM batch WHERE created_at IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_check' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM batch WHERE NOT coalesce((status IN ('CREATED', 'ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'DELAYED', 'DELIVERED', 'CANCELLED')), TRUE)
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_pkey' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM batch x JOIN (SELECT status_id FROM (SELECT status_id FROM batch WHERE status_id IS NOT NULL UNION ALL SELECT status_id FROM stored WHERE status_id IS NOT NULL) kk GROUP BY status_id HAVING count(*) > 1) k ON x.status_id = k.status_id
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'uq_shipment_status_event' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM batch x JOIN (SELECT shipment_id, status, status_time FROM (SELECT shipment_id, status, status_time FROM batch WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND status_time IS NOT NULL UNION ALL SELECT shipment_id, status, status_time FROM stored WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND status_time IS NOT NULL) kk GROUP BY shipment_id, status, status_time HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id AND x.status = k.status AND x.status_time = k.status_time
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'fk_status_shipment' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM batch x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
