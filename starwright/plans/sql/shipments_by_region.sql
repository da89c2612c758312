per_order AS (
  SELECT CASE WHEN lower(rtrim(nfc_normalize(detail_city))) IN ('bogotá', 'medellín') THEN 'Andina'
              WHEN lower(rtrim(nfc_normalize(detail_city))) = 'cali' THEN 'Pacífica'
              WHEN lower(rtrim(nfc_normalize(detail_city))) IN ('barranquilla', 'cartagena') THEN 'Caribe'
              ELSE 'Otra' END AS region,
         source_shipment_id, min(ship_date_key) AS s, min(delivery_date_key) AS d
  FROM shipments_unique GROUP BY 1, 2)
SELECT region, count(*) AS orders, count(d) AS delivered,
       avg(CASE WHEN d IS NOT NULL THEN date_diff('day', strptime(CAST(s AS VARCHAR), '%Y%m%d'),
                                                   strptime(CAST(d AS VARCHAR), '%Y%m%d')) END) AS mean_days
FROM per_order GROUP BY region
