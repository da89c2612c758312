bought AS (SELECT customer_id, max(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS latest, count(DISTINCT source_sale_id) AS invoices,
                  CAST(sum(total) AS DECIMAL(28,2)) AS spend FROM fact_sales GROUP BY customer_id),
ranked AS (SELECT *, count(*) OVER () AS customers, rank() OVER (ORDER BY latest) - 1 AS less_recent,
                  rank() OVER (ORDER BY invoices) - 1 AS less_often, rank() OVER (ORDER BY spend) - 1 AS spend_less FROM bought)
SELECT customer_id, CAST(date_diff('day', latest, (SELECT max(latest) FROM bought)) AS INTEGER) AS days_since, invoices, spend,
       CAST(1 + 5 * less_recent // customers AS INTEGER) AS recency, CAST(1 + 5 * less_often // customers AS INTEGER) AS frequency,
       CAST(1 + 5 * spend_less // customers AS INTEGER) AS monetary
FROM ranked
