SELECT shipment_id, driver_id AS previous_id
FROM shipments WHERE driver_id IN (SELECT driver_id FROM drivers WHERE active = FALSE)
