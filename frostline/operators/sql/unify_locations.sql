WITH plain AS (SELECT location_id, [trim(lower(regexp_replace(x, ' +', ' ', 'g')), ' ') FOR x IN [address_line, city, province_state, country, postal_code]] AS address
               FROM locations WHERE address_line || city || province_state || country || postal_code IS NOT NULL),
removed AS (SELECT b.location_id, min(a.location_id) AS kept FROM plain a JOIN plain b ON a.address = b.address AND a.location_id < b.location_id
            WHERE NOT list_contains(b.address, '') GROUP BY 1)
SELECT location_id, kept AS kept_location_id,
       (SELECT count(*) FROM shipments WHERE origin_location_id = r.location_id) AS origin_shipments,
       (SELECT count(*) FROM shipments WHERE destination_location_id = r.location_id) AS destination_shipments
FROM removed r
