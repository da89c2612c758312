per AS (SELECT carrier_id, count(*) AS delivered, count(*) FILTER (WHERE actual_hours <= est_hours) AS on_time
        FROM unique_orders WHERE actual_hours IS NOT NULL GROUP BY carrier_id)
SELECT p.carrier_id, c.carrier_name, p.delivered, p.on_time, p.on_time / p.delivered AS rate
FROM per p LEFT JOIN dim_carrier c USING (carrier_id)
