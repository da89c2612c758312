SELECT CAST(4 - grouping(year) - grouping(quarter) - grouping(month) - grouping(day) AS INTEGER) AS level,
       year, quarter, month, day, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY ROLLUP (year, quarter, month, day)
