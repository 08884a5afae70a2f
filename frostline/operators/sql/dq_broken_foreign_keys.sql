SELECT 'Broken shipment foreign-key relationships' AS check_name, CAST((SELECT count(*) FROM shipments s
   WHERE s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
      OR s.origin_location_id IS NULL OR NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = s.origin_location_id)
      OR s.destination_location_id IS NULL OR NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = s.destination_location_id)
      OR (s.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driver_id = s.driver_id))
      OR (s.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = s.vehicle_id))) AS BIGINT) AS issue_count
