parts AS (
  SELECT 'invoice_lines' AS table_name, id AS row_id, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS value, 'products' AS target_table,
         'product_id sin registro en products: ' || product_id AS note
  FROM (SELECT DISTINCT id, product_id FROM invoice_lines) WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL
  SELECT 'invoice_lines' AS table_name, id AS row_id, 'invoice_id' AS column_name, CAST(invoice_id AS BIGINT) AS value, 'invoices' AS target_table,
         'invoice_id sin registro en invoices: ' || invoice_id AS note
  FROM (SELECT DISTINCT id, invoice_id FROM invoice_lines) WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices)
  UNION ALL
  SELECT 'invoices' AS table_name, id AS row_id, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS value, 'customers' AS target_table,
         'customer_id sin registro en customers: ' || customer_id AS note
  FROM (SELECT DISTINCT id, customer_id FROM invoices) WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)
  UNION ALL
  SELECT 'invoices' AS table_name, id AS row_id, 'employee_id' AS column_name, CAST(employee_id AS BIGINT) AS value, 'employees' AS target_table,
         'employee_id sin registro en employees: ' || employee_id AS note
  FROM (SELECT DISTINCT id, employee_id FROM invoices) WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees)
  UNION ALL
  SELECT 'stock_readings' AS table_name, id AS row_id, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS value, 'products' AS target_table,
         'product_id sin registro en products: ' || product_id AS note
  FROM (SELECT DISTINCT id, product_id FROM stock_readings) WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL
  SELECT 'shipment_orders' AS table_name, id AS row_id, 'sale_id' AS column_name, CAST(sale_id AS BIGINT) AS value, 'invoices' AS target_table,
         'sale_id sin registro en invoices: ' || sale_id AS note
  FROM (SELECT DISTINCT id, sale_id FROM shipment_orders) WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM invoices)
)
SELECT * FROM parts
