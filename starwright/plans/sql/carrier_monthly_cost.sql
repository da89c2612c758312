SELECT carrier_id, d.year, d.month, count(*) AS orders, CAST(sum(cost) AS DECIMAL(28,2)) AS cost,
       count(*) FILTER (WHERE lower(rtrim(nfc_normalize(method))) = 'express') AS express_orders
FROM unique_orders o JOIN dim_date d ON d.date_key = o.ship_date_key
GROUP BY carrier_id, d.year, d.month
