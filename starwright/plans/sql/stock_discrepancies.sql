readings AS (SELECT i.source_inventory_id, i.product_id, i.quantity AS stock, r.updated_at
             FROM fact_inventory i JOIN inventory_rows r ON r.id = i.source_inventory_id),
neighbours AS (SELECT *, lag(source_inventory_id) OVER w AS previous_inventory_id, lag(stock) OVER w AS stock_before,
                      lag(updated_at) OVER w AS since
               FROM readings WINDOW w AS (PARTITION BY product_id ORDER BY updated_at, source_inventory_id)),
sold_times AS (SELECT product_id, quantity, sold_at FROM sales_rows WHERE quantity IS NOT NULL AND unit_price IS NOT NULL),
between_readings AS (
  SELECT n.source_inventory_id, sum(s.quantity) AS sold
  FROM neighbours n JOIN sold_times s ON s.product_id = n.product_id AND s.sold_at > n.since AND s.sold_at <= n.updated_at
  GROUP BY n.source_inventory_id)
SELECT source_inventory_id, product_id, previous_inventory_id, stock_before, CAST(coalesce(sold, 0) AS BIGINT) AS sold, stock,
       CAST(stock - stock_before + coalesce(sold, 0) AS BIGINT) AS difference
FROM neighbours LEFT JOIN between_readings USING (source_inventory_id)
WHERE previous_inventory_id IS NOT NULL
