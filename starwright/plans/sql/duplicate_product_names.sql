p AS (SELECT product_id, product_name, lower(rtrim(nfc_normalize(product_name))) AS k FROM dim_product
      WHERE product_name IS NOT NULL),
g AS (SELECT k FROM p GROUP BY k HAVING count(*) > 1)
SELECT product_id, product_name, 'Nombre similar: ' || product_name AS note FROM p WHERE k IN (SELECT k FROM g)
