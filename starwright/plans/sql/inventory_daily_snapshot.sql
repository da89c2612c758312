rows_q AS (SELECT product_id, CAST(strftime(updated_at, '%Y%m%d') AS INTEGER) AS date_key, id, updated_at,
                  CAST(CASE WHEN quantity < 0 THEN 0 WHEN quantity > 1000 THEN 100 ELSE quantity END AS INTEGER) AS q
           FROM inventory_rows WHERE quantity IS NOT NULL)
SELECT product_id, date_key, first(q ORDER BY updated_at DESC, id DESC) AS closing_quantity,
       count(*) AS readings, min(q) AS min_quantity, max(q) AS max_quantity
FROM rows_q GROUP BY product_id, date_key
