-- Stored column types equal the declared ones in these tables, so only over-long text can occur.
SELECT 'customers' AS table_name, 'customer_name' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM customers WHERE length(customer_name) > 120
UNION ALL
SELECT 'customers' AS table_name, 'customer_type' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM customers WHERE length(customer_type) > 30
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM customers WHERE length(email) > 255
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM customers WHERE length(phone) > 30
UNION ALL
SELECT 'locations' AS table_name, 'facility_name' AS column_name, CAST(location_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM locations WHERE length(facility_name) > 120
UNION ALL
SELECT 'locations' AS table_name, 'address_line' AS column_name, CAST(location_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM locations WHERE length(address_line) > 180
UNION ALL
SELECT 'locations' AS table_name, 'city' AS column_name, CAST(location_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM locations WHERE length(city) > 80
UNION ALL
SELECT 'locations' AS table_name, 'province_state' AS column_name, CAST(location_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM locations WHERE length(province_state) > 80
UNION ALL
SELECT 'locations' AS table_name, 'country' AS column_name, CAST(location_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM locations WHERE length(country) > 80
UNION ALL
SELECT 'locations' AS table_name, 'postal_code' AS column_name, CAST(location_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM locations WHERE length(postal_code) > 20
UNION ALL
SELECT 'drivers' AS table_name, 'first_name' AS column_name, CAST(driver_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM drivers WHERE length(first_name) > 60
UNION ALL
SELECT 'drivers' AS table_name, 'last_name' AS column_name, CAST(driver_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM drivers WHERE length(last_name) > 60
UNION ALL
SELECT 'drivers' AS table_name, 'license_number' AS column_name, CAST(driver_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM drivers WHERE length(license_number) > 50
UNION ALL
SELECT 'vehicles' AS table_name, 'unit_number' AS column_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM vehicles WHERE length(unit_number) > 30
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_type' AS column_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM vehicles WHERE length(vehicle_type) > 40
UNION ALL
SELECT 'shipments' AS table_name, 'reference_number' AS column_name, CAST(shipment_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM shipments WHERE length(reference_number) > 40
UNION ALL
SELECT 'shipments' AS table_name, 'cargo_type' AS column_name, CAST(shipment_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM shipments WHERE length(cargo_type) > 80
UNION ALL
SELECT 'shipments' AS table_name, 'source_system' AS column_name, CAST(shipment_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM shipments WHERE length(source_system) > 30
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'status' AS column_name, CAST(status_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM shipment_status_history WHERE length(status) > 30
UNION ALL
SELECT 'temperature_readings' AS table_name, 'sensor_id' AS column_name, CAST(reading_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM temperature_readings WHERE length(sensor_id) > 50
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, CAST(invoice_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM invoices WHERE length(invoice_number) > 40
UNION ALL
SELECT 'invoices' AS table_name, 'payment_status' AS column_name, CAST(invoice_id AS VARCHAR) AS row_key, 'too_long' AS problem FROM invoices WHERE length(payment_status) > 20
