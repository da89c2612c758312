latest AS (SELECT product_id, first(i.quantity ORDER BY updated_at DESC, id DESC) AS stock,
                  first(date_key ORDER BY updated_at DESC, id DESC) AS stock_date_key
           FROM fact_inventory i JOIN inventory_rows r USING (product_id) WHERE r.id = i.source_inventory_id GROUP BY product_id),
days_sold AS (SELECT product_id, quantity, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact_sales),
recent AS (SELECT product_id, sum(quantity) AS sold FROM days_sold WHERE day > (SELECT max(day) FROM days_sold) - 28 GROUP BY product_id)
SELECT product_id, stock, stock_date_key, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CASE WHEN sold > 0 THEN CAST(stock AS DOUBLE) * 28 / sold END AS cover_days
FROM latest FULL JOIN recent USING (product_id)
