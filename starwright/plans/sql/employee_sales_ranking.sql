per AS (SELECT employee_id, count(DISTINCT source_sale_id) AS invoices, count(*) AS lines,
               CAST(sum(total) AS DECIMAL(28,2)) AS revenue FROM fact_sales GROUP BY employee_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, employee_id) AS INTEGER) AS rank, p.employee_id,
       e.employee_name, e.job_title, p.invoices, p.lines, p.revenue
FROM per p LEFT JOIN dim_employee e USING (employee_id)
