c AS (SELECT customer_id, email, lower(rtrim(nfc_normalize(email))) AS k FROM dim_customer
      WHERE email IS NOT NULL AND rtrim(email) <> ''),
g AS (SELECT k FROM c GROUP BY k HAVING count(*) > 1)
SELECT customer_id, email, 'Email duplicado: ' || email AS note FROM c WHERE k IN (SELECT k FROM g)
