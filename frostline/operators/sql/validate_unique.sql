SELECT 'customers' AS table_name, 'customers_pkey' AS constraint_name, CAST(x.customer_id AS VARCHAR) AS row_key
FROM customers x JOIN (SELECT customer_id FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) kk GROUP BY customer_id HAVING count(*) > 1) k ON x.customer_id = k.customer_id
UNION ALL
SELECT 'customers' AS table_name, 'customers_email_key' AS constraint_name, CAST(x.customer_id AS VARCHAR) AS row_key
FROM customers x JOIN (SELECT email FROM (SELECT email FROM customers WHERE email IS NOT NULL) kk GROUP BY email HAVING count(*) > 1) k ON x.email = k.email
UNION ALL
SELECT 'locations' AS table_name, 'locations_pkey' AS constraint_name, CAST(x.location_id AS VARCHAR) AS row_key
FROM locations x JOIN (SELECT location_id FROM (SELECT location_id FROM locations WHERE location_id IS NOT NULL) kk GROUP BY location_id HAVING count(*) > 1) k ON x.location_id = k.location_id
UNION ALL
SELECT 'locations' AS table_name, 'uq_location_address' AS constraint_name, CAST(x.location_id AS VARCHAR) AS row_key
FROM locations x JOIN (SELECT address_line, city, province_state, country, postal_code FROM (SELECT address_line, city, province_state, country, postal_code FROM locations WHERE address_line IS NOT NULL AND city IS NOT NULL AND province_state IS NOT NULL AND country IS NOT NULL AND postal_code IS NOT NULL) kk GROUP BY address_line, city, province_state, country, postal_code HAVING count(*) > 1) k ON x.address_line = k.address_line AND x.city = k.city AND x.province_state = k.province_state AND x.country = k.country AND x.postal_code = k.postal_code
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_pkey' AS constraint_name, CAST(x.driver_id AS VARCHAR) AS row_key
FROM drivers x JOIN (SELECT driver_id FROM (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) kk GROUP BY driver_id HAVING count(*) > 1) k ON x.driver_id = k.driver_id
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_license_number_key' AS constraint_name, CAST(x.driver_id AS VARCHAR) AS row_key
FROM drivers x JOIN (SELECT license_number FROM (SELECT license_number FROM drivers WHERE license_number IS NOT NULL) kk GROUP BY license_number HAVING count(*) > 1) k ON x.license_number = k.license_number
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_pkey' AS constraint_name, CAST(x.vehicle_id AS VARCHAR) AS row_key
FROM vehicles x JOIN (SELECT vehicle_id FROM (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) kk GROUP BY vehicle_id HAVING count(*) > 1) k ON x.vehicle_id = k.vehicle_id
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_unit_number_key' AS constraint_name, CAST(x.vehicle_id AS VARCHAR) AS row_key
FROM vehicles x JOIN (SELECT unit_number FROM (SELECT unit_number FROM vehicles WHERE unit_number IS NOT NULL) kk GROUP BY unit_number HAVING count(*) > 1) k ON x.unit_number = k.unit_number
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_pkey' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x JOIN (SELECT shipment_id FROM (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL) kk GROUP BY shipment_id HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_reference_number_key' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM shipments x JOIN (SELECT reference_number FROM (SELECT reference_number FROM shipments WHERE reference_number IS NOT NULL) kk GROUP BY reference_number HAVING count(*) > 1) k ON x.reference_number = k.reference_number
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_pkey' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM shipment_status_history x JOIN (SELECT status_id FROM (SELECT status_id FROM shipment_status_history WHERE status_id IS NOT NULL) kk GROUP BY status_id HAVING count(*) > 1) k ON x.status_id = k.status_id
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'uq_shipment_status_event' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM shipment_status_history x JOIN (SELECT shipment_id, status, status_time FROM (SELECT shipment_id, status, status_time FROM shipment_status_history WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND status_time IS NOT NULL) kk GROUP BY shipment_id, status, status_time HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id AND x.status = k.status AND x.status_time = k.status_time
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_pkey' AS constraint_name, CAST(x.reading_id AS VARCHAR) AS row_key
FROM temperature_readings x JOIN (SELECT reading_id FROM (SELECT reading_id FROM temperature_readings WHERE reading_id IS NOT NULL) kk GROUP BY reading_id HAVING count(*) > 1) k ON x.reading_id = k.reading_id
UNION ALL
SELECT 'temperature_readings' AS table_name, 'uq_sensor_reading' AS constraint_name, CAST(x.reading_id AS VARCHAR) AS row_key
FROM temperature_readings x JOIN (SELECT shipment_id, sensor_id, recorded_at FROM (SELECT shipment_id, sensor_id, recorded_at FROM temperature_readings WHERE shipment_id IS NOT NULL AND sensor_id IS NOT NULL AND recorded_at IS NOT NULL) kk GROUP BY shipment_id, sensor_id, recorded_at HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id AND x.sensor_id = k.sensor_id AND x.recorded_at = k.recorded_at
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_pkey' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x JOIN (SELECT invoice_id FROM (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL) kk GROUP BY invoice_id HAVING count(*) > 1) k ON x.invoice_id = k.invoice_id
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_invoice_number_key' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x JOIN (SELECT invoice_number FROM (SELECT invoice_number FROM invoices WHERE invoice_number IS NOT NULL) kk GROUP BY invoice_number HAVING count(*) > 1) k ON x.invoice_number = k.invoice_number
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_shipment_id_key' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x JOIN (SELECT shipment_id FROM (SELECT shipment_id FROM invoices WHERE shipment_id IS NOT NULL) kk GROUP BY shipment_id HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id
