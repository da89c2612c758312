per AS (SELECT customer_id, count(*) AS line_count, CAST(sum(total) AS DECIMAL(28,2)) AS spend
        FROM fact_sales GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, p.customer_id,
       d.customer_name, p.line_count, p.spend
FROM per p LEFT JOIN dim_customer d USING (customer_id)
ORDER BY spend DESC, customer_id LIMIT 5
