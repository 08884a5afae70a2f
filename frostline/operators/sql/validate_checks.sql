SELECT 'customers' AS table_name, 'customers_customer_type_check' AS constraint_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE NOT coalesce((customer_type IN ('RETAILER', 'GROWER', 'DISTRIBUTOR', 'MANUFACTURER', 'OTHER')), TRUE)
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_vehicle_type_check' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE NOT coalesce((vehicle_type IN ('TRACTOR', 'REFRIGERATED_TRAILER', 'DRY_VAN', 'STRAIGHT_TRUCK')), TRUE)
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicles_model_year_check' AS constraint_name, CAST(vehicle_id AS VARCHAR) AS row_key FROM vehicles WHERE NOT coalesce((model_year BETWEEN 1990 AND 2100), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_weight_kg_check' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((weight_kg > 0), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_agreed_revenue_check' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((agreed_revenue >= 0), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'shipments_estimated_cost_check' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((estimated_cost >= 0), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_different_locations' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((origin_location_id <> destination_location_id), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_scheduled_timeline' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((scheduled_delivery_at > scheduled_pickup_at), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_actual_timeline' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((actual_pickup_at IS NULL OR actual_delivery_at IS NULL OR actual_delivery_at >= actual_pickup_at), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_required_temperature' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((required_temperature_c IS NULL OR required_temperature_c BETWEEN -40 AND 25), TRUE)
UNION ALL
SELECT 'shipments' AS table_name, 'chk_shipments_source_system' AS constraint_name, CAST(shipment_id AS VARCHAR) AS row_key FROM shipments WHERE NOT coalesce((source_system IN ('SYNTHETIC_GENERATOR', 'TMS', 'EDI', 'MANUAL')), TRUE)
UNION ALL
SELECT 'shipment_status_history' AS table_name, 'shipment_status_history_status_check' AS constraint_name, CAST(status_id AS VARCHAR) AS row_key FROM shipment_status_history WHERE NOT coalesce((status IN ('CREATED', 'ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'DELAYED', 'DELIVERED', 'CANCELLED')), TRUE)
UNION ALL
SELECT 'temperature_readings' AS table_name, 'temperature_readings_temperature_c_check' AS constraint_name, CAST(reading_id AS VARCHAR) AS row_key FROM temperature_readings WHERE NOT coalesce((temperature_c BETWEEN -80 AND 60), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_amount_check' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce((amount >= 0), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'invoices_payment_status_check' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce((payment_status IN ('PENDING', 'PAID', 'OVERDUE', 'VOID')), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'chk_invoice_dates' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce((due_date >= invoice_date), TRUE)
UNION ALL
SELECT 'invoices' AS table_name, 'chk_paid_timestamp' AS constraint_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE NOT coalesce(((payment_status = 'PAID' AND paid_at IS NOT NULL) OR (payment_status <> 'PAID' AND paid_at IS NULL)), TRUE)
