SELECT s.shipment_id, s.reference_number,
       (SELECT customer_name FROM customers c WHERE c.customer_id = s.customer_id) AS customer_name,
       (SELECT city || ', ' || province_state FROM locations l WHERE l.location_id = s.origin_location_id) AS origin,
       (SELECT city || ', ' || province_state FROM locations l WHERE l.location_id = s.destination_location_id) AS destination,
       (SELECT first_name || ' ' || last_name FROM drivers d WHERE d.driver_id = s.driver_id) AS driver_name,
       (SELECT unit_number FROM vehicles v WHERE v.vehicle_id = s.vehicle_id) AS unit_number,
       h.status AS current_status,
       (sign(epoch_us(s.actual_delivery_at) - epoch_us(s.scheduled_delivery_at))
        * ((abs(epoch_us(s.actual_delivery_at) - epoch_us(s.scheduled_delivery_at)) + 18000000) // 36000000) / 100)::DECIMAL(14,2) AS hours_late,
       coalesce(r.n, 0) AS reading_count, coalesce(r.warm, 0) AS excursion_count, r.furthest AS max_deviation_c,
       coalesce(i.n, 0) AS invoice_count, coalesce(i.total, 0) AS invoiced_amount, coalesce(i.due, 0) AS outstanding_amount
FROM shipments s
LEFT JOIN (SELECT shipment_id, status FROM shipment_status_history
           QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_time DESC, status_id DESC) = 1) h ON h.shipment_id = s.shipment_id
LEFT JOIN (SELECT d.shipment_id, count(*) AS n, count(*) FILTER (WHERE abs(temperature_c - required_temperature_c) > 3) AS warm,
                  max(abs(temperature_c - required_temperature_c)) AS furthest
           FROM (SELECT DISTINCT reading_id, shipment_id, temperature_c FROM temperature_readings) d
           JOIN shipments USING (shipment_id) GROUP BY 1) r ON r.shipment_id = s.shipment_id
LEFT JOIN (SELECT shipment_id, count(*) AS n, sum(amount) AS total, sum(amount) FILTER (WHERE payment_status IN ('PENDING', 'OVERDUE')) AS due
           FROM invoices GROUP BY 1) i ON i.shipment_id = s.shipment_id
