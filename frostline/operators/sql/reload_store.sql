SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
  UNION ALL SELECT 'locations', count(*) FROM locations
  UNION ALL SELECT 'drivers', count(*) FROM drivers
  UNION ALL SELECT 'vehicles', count(*) FROM vehicles
  UNION ALL SELECT 'shipments', count(*) FROM shipments
  UNION ALL SELECT 'shipment_status_history', count(*) FROM shipment_status_history
  UNION ALL SELECT 'temperature_readings', count(*) FROM temperature_readings
  UNION ALL SELECT 'invoices', count(*) FROM invoices) t
