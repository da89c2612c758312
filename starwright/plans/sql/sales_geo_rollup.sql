cust AS (SELECT customer_id, city, CASE WHEN lower(rtrim(nfc_normalize(city))) IN ('bogotá', 'medellín') THEN 'Andina' WHEN lower(rtrim(nfc_normalize(city))) = 'cali' THEN 'Pacífica' WHEN lower(rtrim(nfc_normalize(city))) IN ('barranquilla', 'cartagena') THEN 'Caribe' ELSE 'Otra' END AS region FROM dim_customer)
SELECT CAST(2 - grouping(region) - grouping(city) AS INTEGER) AS level, region, city,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM fact_sales JOIN cust USING (customer_id)
GROUP BY ROLLUP (region, city)
