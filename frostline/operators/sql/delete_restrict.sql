SELECT s.customer_id AS parent_key, 'shipments' AS child_table, 'fk_shipments_customer' AS constraint_name, s.shipment_id AS child_key
FROM shipments s WHERE s.customer_id IN (SELECT customer_id FROM customers WHERE active = FALSE)
