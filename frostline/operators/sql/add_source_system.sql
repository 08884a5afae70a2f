SELECT shipment_id, coalesce(source_system, 'SYNTHETIC_GENERATOR') AS source_system,
       coalesce(source_system, 'SYNTHETIC_GENERATOR') IN ('SYNTHETIC_GENERATOR', 'TMS', 'EDI', 'MANUAL') AS valid
FROM shipments
