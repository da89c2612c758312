per AS (SELECT product_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(total) AS DECIMAL(28,2)) AS revenue FROM fact_sales GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, p.product_id,
       d.product_name, d.category, p.line_count, p.units, p.revenue
FROM per p LEFT JOIN dim_product d USING (product_id)
ORDER BY revenue DESC, product_id LIMIT 5
