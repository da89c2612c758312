cust AS (SELECT customer_id, CASE WHEN lower(rtrim(nfc_normalize(city))) IN ('bogotá', 'medellín') THEN 'Andina' WHEN lower(rtrim(nfc_normalize(city))) = 'cali' THEN 'Pacífica' WHEN lower(rtrim(nfc_normalize(city))) IN ('barranquilla', 'cartagena') THEN 'Caribe' ELSE 'Otra' END AS region FROM dim_customer)
SELECT CAST(grouping(year, category, region) AS INTEGER) AS grouping_id, year, category, region,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue, count(*) AS lines
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_id) JOIN cust USING (customer_id)
GROUP BY CUBE (year, category, region)
