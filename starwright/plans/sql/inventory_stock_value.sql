rows_q AS (SELECT product_id, CAST(strftime(updated_at, '%Y%m%d') AS INTEGER) AS date_key, id, updated_at,
                  CAST(CASE WHEN quantity < 0 THEN 0 WHEN quantity > 1000 THEN 100 ELSE quantity END AS INTEGER) AS q
           FROM inventory_rows WHERE quantity IS NOT NULL),
snap AS (SELECT product_id, date_key, first(q ORDER BY updated_at DESC, id DESC) AS closing_quantity
         FROM rows_q GROUP BY product_id, date_key),
read_days AS (SELECT product_id, closing_quantity, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM snap),
spans AS (SELECT *, coalesce(lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1, (SELECT max(day) FROM read_days)) AS until
          FROM read_days),
held AS (SELECT product_id, closing_quantity, unnest(generate_series(day, until, INTERVAL 1 DAY)) AS day FROM spans)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, category, count(*) AS products,
       CAST(sum(closing_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(closing_quantity AS DECIMAL(38,2)) * price) AS DECIMAL(28,2)) AS stock_value
FROM held JOIN dim_product USING (product_id)
GROUP BY ALL
