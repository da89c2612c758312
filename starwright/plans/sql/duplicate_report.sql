c AS (SELECT customer_id, email, lower(rtrim(nfc_normalize(email))) AS k FROM dim_customer
      WHERE email IS NOT NULL AND rtrim(email) <> ''),
cg AS (SELECT k FROM c GROUP BY k HAVING count(*) > 1),
p AS (SELECT product_id, product_name, lower(rtrim(nfc_normalize(product_name))) AS k FROM dim_product
      WHERE product_name IS NOT NULL),
pg AS (SELECT k FROM p GROUP BY k HAVING count(*) > 1)
SELECT 'dim_customer' AS table_name, 'customer_id' AS id_column, customer_id AS id, 'Email duplicado: ' || email AS note
FROM c WHERE k IN (SELECT k FROM cg)
UNION ALL
SELECT 'dim_product', 'product_id', product_id, 'Nombre similar: ' || product_name FROM p WHERE k IN (SELECT k FROM pg)
