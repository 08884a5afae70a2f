SELECT 'shipments' AS table_name, 'fk_shipments_customer' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_driver' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driver_id = x.driver_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_vehicle' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x WHERE x.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = x.vehicle_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_origin' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x WHERE x.origin_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE p.location_id = x.origin_location_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_destination' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x WHERE x.destination_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE p.location_id = x.destination_location_id)
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'fk_status_shipment' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM shipment_status_history x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
UNION ALL
SELECT 'temperature_readings' AS table_name, 'fk_temperature_shipment' AS constraint_name, CAST(x.reading_id AS VARCHAR) AS row_key
FROM temperature_readings x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
UNION ALL
SELECT 'invoices' AS table_name, 'fk_invoice_shipment' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
