SELECT year, is_holiday, CAST(sum(total) AS DECIMAL(28,2)) AS revenue, count(*) AS lines,
       count(DISTINCT date_key) AS sale_days,
       CAST(CAST(sum(total) AS DECIMAL(28,2)) AS DOUBLE) / count(DISTINCT date_key) AS revenue_per_day
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY year, is_holiday
