per AS (SELECT year, month, category, CAST(sum(total) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
        FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_id)
        GROUP BY year, month, category)
SELECT year, month, category, revenue, units,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS share
FROM per
