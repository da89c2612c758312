SELECT CAST(2 - grouping(category) - grouping(product_id) AS INTEGER) AS level, category, product_id,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ROLLUP (category, product_id)
