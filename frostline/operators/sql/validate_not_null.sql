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
SELECT 'shipments' AS table_name, 'shipments_shipment_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_reference_number_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE reference_number IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_customer_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE customer_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_origin_location_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE origin_location_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_destination_location_id_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE destination_location_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_scheduled_pickup_at_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE scheduled_pickup_at IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_scheduled_delivery_at_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE scheduled_delivery_at IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_cargo_type_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE cargo_type IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_weight_kg_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE weight_kg IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_agreed_revenue_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE agreed_revenue IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_estimated_cost_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE estimated_cost IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_source_system_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE source_system IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_created_at_not_null' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE created_at IS NULL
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
