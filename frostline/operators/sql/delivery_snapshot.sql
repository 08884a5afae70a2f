WITH s AS (SELECT count(*) AS total, count(*) FILTER (WHERE actual_delivery_at IS NOT NULL) AS delivered,
                  count(*) FILTER (WHERE actual_delivery_at > scheduled_delivery_at) AS late, count(*) FILTER (WHERE actual_delivery_at <= scheduled_delivery_at) AS on_time FROM shipments)
SELECT CAST(total AS BIGINT) AS total_shipments, CAST(delivered AS BIGINT) AS delivered_shipments,
       CAST(late AS BIGINT) AS late_deliveries, CAST(CASE WHEN CAST(delivered AS HUGEINT) IS NULL OR CAST(delivered AS HUGEINT) = 0 OR CAST(10000 * CAST(on_time AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST(sign(CAST(10000 * CAST(on_time AS HUGEINT) AS HUGEINT)) * sign(CAST(delivered AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(on_time AS HUGEINT) AS HUGEINT)) + abs(CAST(delivered AS HUGEINT))) // (2 * abs(CAST(delivered AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_delivery_pct
FROM s
