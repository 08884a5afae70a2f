WITH migrated_shipments AS (
  SELECT * REPLACE (coalesce(source_system, 'SYNTHETIC_GENERATOR') AS source_system) FROM shipments)
SELECT 'customers' AS table_name, 'customers_customer_id_not_null' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customers_customer_name_not_null' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customers_customer_type_not_null' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_type IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customers_active_not_null' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE active IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customers_created_at_not_null' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE created_at IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customers_customer_type_check' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE NOT coalesce((customer_type IN ('RETAILER', 'GROWER', 'DISTRIBUTOR', 'MANUFACTURER', 'OTHER')), TRUE)
UNION ALL
SELECT 'customers' AS table_name, 'customers_pkey' AS constraint_name, CAST(x.customer_id AS VARCHAR) AS row_key
FROM customers x JOIN (SELECT customer_id FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) kk GROUP BY customer_id HAVING count(*) > 1) k ON x.customer_id = k.customer_id
UNION ALL
SELECT 'customers' AS table_name, 'customers_email_key' AS constraint_name, CAST(x.customer_id AS VARCHAR) AS row_key
FROM customers x JOIN (SELECT email FROM (SELECT email FROM customers WHERE email IS NOT NULL) kk GROUP BY email HAVING count(*) > 1) k ON x.email = k.email
UNION ALL
SELECT 'locations' AS table_name, 'locations_location_id_not_null' AS constraint_name, CAST(location_id AS VARCHAR) AS row_key FROM locations WHERE location_id IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'locations_city_not_null' AS constraint_name, CAST(location_id AS VARCHAR) AS row_key FROM locations WHERE city IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'locations_province_state_not_null' AS constraint_name, CAST(location_id AS VARCHAR) AS row_key FROM locations WHERE province_state IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'locations_country_not_null' AS constraint_name, CAST(location_id AS VARCHAR) AS row_key FROM locations WHERE country IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'locations_created_at_not_null' AS constraint_name, CAST(location_id AS VARCHAR) AS row_key FROM locations WHERE created_at IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'locations_pkey' AS constraint_name, CAST(x.location_id AS VARCHAR) AS row_key
FROM locations x JOIN (SELECT location_id FROM (SELECT location_id FROM locations WHERE location_id IS NOT NULL) kk GROUP BY location_id HAVING count(*) > 1) k ON x.location_id = k.location_id
UNION ALL
SELECT 'locations' AS table_name, 'uq_location_address' AS constraint_name, CAST(x.location_id AS VARCHAR) AS row_key
FROM locations x JOIN (SELECT address_line, city, province_state, country, postal_code FROM (SELECT address_line, city, province_state, country, postal_code FROM locations WHERE address_line IS NOT NULL AND city IS NOT NULL AND province_state IS NOT NULL AND country IS NOT NULL AND postal_code IS NOT NULL) kk GROUP BY address_line, city, province_state, country, postal_code HAVING count(*) > 1) k ON x.address_line = k.address_line AND x.city = k.city AND x.province_state = k.province_state AND x.country = k.country AND x.postal_code = k.postal_code
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_driver_id_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE driver_id IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_first_name_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE first_name IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_last_name_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE last_name IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_license_number_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE license_number IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_hire_date_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE hire_date IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_active_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE active IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_created_at_not_null' AS constraint_name, CAST(driver_id AS VARCHAR) AS row_key FROM drivers WHERE created_at IS NULL
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_pkey' AS constraint_name, CAST(x.driver_id AS VARCHAR) AS row_key
FROM drivers x JOIN (SELECT driver_id FROM (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) kk GROUP BY driver_id HAVING count(*) > 1) k ON x.driver_id = k.driver_id
UNION ALL
SELECT 'drivers' AS table_name, 'drivers_license_number_key' AS constraint_name, CAST(x.driver_id AS VARCHAR) AS row_key
FROM drivers x JOIN (SELECT license_number FROM (SELECT license_number FROM drivers WHERE license_number IS NOT NULL) kk GROUP BY license_number HAVING count(*) > 1) k ON x.license_number = k.license_number
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_vehicle_id_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE vehicle_id IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_unit_number_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE unit_number IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_vehicle_type_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE vehicle_type IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_model_year_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE model_year IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_refrigerated_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE refrigerated IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_active_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE active IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_created_at_not_null' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE created_at IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_vehicle_type_check' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE NOT coalesce((vehicle_type IN ('TRACTOR', 'REFRIGERATED_TRAILER', 'DRY_VAN', 'STRAIGHT_TRUCK')), TRUE)
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_model_year_check' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE NOT coalesce((model_year BETWEEN 1990 AND 2100), TRUE)
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_pkey' AS constraint_name, CAST(x.vehicle_id AS VARCHAR) AS row_key
FROM vehicles x JOIN (SELECT vehicle_id FROM (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) kk GROUP BY vehicle_id HAVING count(*) > 1) k ON x.vehicle_id = k.vehicle_id
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_unit_number_key' AS constraint_name, CAST(x.vehicle_id AS VARCHAR) AS row_key
FROM vehicles x JOIN (SELECT unit_number FROM (SELECT unit_number FROM vehicles WHERE unit_number IS NOT NULL) kk GROUP BY unit_number HAVING count(*) > 1) k ON x.unit_number = k.unit_number
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_shipment_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_reference_number_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE reference_number IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_customer_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE customer_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_origin_location_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE origin_location_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_destination_location_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE destination_location_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_scheduled_pickup_at_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE scheduled_pickup_at IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_scheduled_delivery_at_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE scheduled_delivery_at IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_cargo_type_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE cargo_type IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_weight_kg_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE weight_kg IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_agreed_revenue_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE agreed_revenue IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_estimated_cost_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE estimated_cost IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_source_system_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE source_system IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_created_at_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE created_at IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_weight_kg_check' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((weight_kg > 0), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_agreed_revenue_check' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((agreed_revenue >= 0), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_estimated_cost_check' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((estimated_cost >= 0), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_different_locations' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((origin_location_id <> destination_location_id), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_scheduled_timeline' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((scheduled_delivery_at > scheduled_pickup_at), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_actual_timeline' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((actual_pickup_at IS NULL OR actual_delivery_at IS NULL OR actual_delivery_at >= actual_pickup_at), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_required_temperature' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((required_temperature_c IS NULL OR required_temperature_c BETWEEN -40 AND 25), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_shipments_source_system' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM migrated_shipments WHERE NOT coalesce((source_system IN ('SYNTHETIC_GENERATOR', 'TMS', 'EDI', 'MANUAL')), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_pkey' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x JOIN (SELECT shipment_id FROM (SELECT shipment_id FROM migrated_shipments WHERE shipment_id IS NOT NULL) kk GROUP BY shipment_id HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_reference_number_key' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x JOIN (SELECT reference_number FROM (SELECT reference_number FROM migrated_shipments WHERE reference_number IS NOT NULL) kk GROUP BY reference_number HAVING count(*) > 1) k ON x.reference_number = k.reference_number
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_customer' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_driver' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driver_id = x.driver_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_vehicle' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x WHERE x.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = x.vehicle_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_origin' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x WHERE x.origin_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE p.location_id = x.origin_location_id)
UNION ALL
SELECT 'shipments' AS table_name, 'fk_shipments_destination' AS constraint_name, CAST(x.shipment_id AS VARCHAR) AS row_key
FROM migrated_shipments x WHERE x.destination_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE p.location_id = x.destination_location_id)
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_id_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE status_id IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_shipment_id_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE status IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_time_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE status_time IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_created_at_not_null' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE created_at IS NULL
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_check' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE NOT coalesce((status IN ('CREATED', 'ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'DELAYED', 'DELIVERED', 'CANCELLED')), TRUE)
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_pkey' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM shipment_status_history x JOIN (SELECT status_id FROM (SELECT status_id FROM shipment_status_history WHERE status_id IS NOT NULL) kk GROUP BY status_id HAVING count(*) > 1) k ON x.status_id = k.status_id
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'uq_shipment_status_event' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM shipment_status_history x JOIN (SELECT shipment_id, status, status_time FROM (SELECT shipment_id, status, status_time FROM shipment_status_history WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND status_time IS NOT NULL) kk GROUP BY shipment_id, status, status_time HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id AND x.status = k.status AND x.status_time = k.status_time
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'fk_status_shipment' AS constraint_name, CAST(x.status_id AS VARCHAR) AS row_key
FROM shipment_status_history x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_reading_id_not_null' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE reading_id IS NULL
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_shipment_id_not_null' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE shipment_id IS NULL
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_recorded_at_not_null' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE recorded_at IS NULL
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_temperature_c_not_null' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE temperature_c IS NULL
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_sensor_id_not_null' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE sensor_id IS NULL
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_created_at_not_null' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE created_at IS NULL
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_temperature_c_check' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE NOT coalesce((temperature_c BETWEEN -80 AND 60), TRUE)
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_pkey' AS constraint_name, CAST(x.reading_id AS VARCHAR) AS row_key
FROM temperature_readings x JOIN (SELECT reading_id FROM (SELECT reading_id FROM temperature_readings WHERE reading_id IS NOT NULL) kk GROUP BY reading_id HAVING count(*) > 1) k ON x.reading_id = k.reading_id
UNION ALL
SELECT 'temperature_readings' AS table_name, 'uq_sensor_reading' AS constraint_name, CAST(x.reading_id AS VARCHAR) AS row_key
FROM temperature_readings x JOIN (SELECT shipment_id, sensor_id, recorded_at FROM (SELECT shipment_id, sensor_id, recorded_at FROM temperature_readings WHERE shipment_id IS NOT NULL AND sensor_id IS NOT NULL AND recorded_at IS NOT NULL) kk GROUP BY shipment_id, sensor_id, recorded_at HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id AND x.sensor_id = k.sensor_id AND x.recorded_at = k.recorded_at
UNION ALL
SELECT 'temperature_readings' AS table_name, 'fk_temperature_shipment' AS constraint_name, CAST(x.reading_id AS VARCHAR) AS row_key
FROM temperature_readings x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_invoice_id_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE invoice_id IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_invoice_number_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE invoice_number IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_shipment_id_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE shipment_id IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_invoice_date_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE invoice_date IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_due_date_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE due_date IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_amount_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE amount IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_payment_status_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE payment_status IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_created_at_not_null' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE created_at IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_amount_check' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce((amount >= 0), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_payment_status_check' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce((payment_status IN ('PENDING', 'PAID', 'OVERDUE', 'VOID')), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'chk_invoice_dates' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce((due_date >= invoice_date), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'chk_paid_timestamp' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce(((payment_status = 'PAID' AND paid_at IS NOT NULL) OR (payment_status <> 'PAID' AND paid_at IS NULL)), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_pkey' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x JOIN (SELECT invoice_id FROM (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL) kk GROUP BY invoice_id HAVING count(*) > 1) k ON x.invoice_id = k.invoice_id
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_invoice_number_key' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x JOIN (SELECT invoice_number FROM (SELECT invoice_number FROM invoices WHERE invoice_number IS NOT NULL) kk GROUP BY invoice_number HAVING count(*) > 1) k ON x.invoice_number = k.invoice_number
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_shipment_id_key' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x JOIN (SELECT shipment_id FROM (SELECT shipment_id FROM invoices WHERE shipment_id IS NOT NULL) kk GROUP BY shipment_id HAVING count(*) > 1) k ON x.shipment_id = k.shipment_id
UNION ALL
SELECT 'invoices' AS table_name, 'fk_invoice_shipment' AS constraint_name, CAST(x.invoice_id AS VARCHAR) AS row_key
FROM invoices x WHERE x.shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = x.shipment_id)
