counts AS (
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS k, (SELECT count(*) FROM products WHERE id IS NULL) AS nk
  UNION ALL SELECT 'product_changes', (SELECT count(*) FROM product_changes), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes)), (SELECT count(*) FROM product_changes WHERE change_id IS NULL)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)), (SELECT count(*) FROM customers WHERE id IS NULL)
  UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)), (SELECT count(*) FROM employees WHERE id IS NULL)
  UNION ALL SELECT 'suppliers', (SELECT count(*) FROM suppliers), (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)), (SELECT count(*) FROM suppliers WHERE id IS NULL)
  UNION ALL SELECT 'carriers', (SELECT count(*) FROM carriers), (SELECT count(*) FROM (SELECT DISTINCT * FROM carriers)), (SELECT count(*) FROM carriers WHERE id IS NULL)
  UNION ALL SELECT 'routes', (SELECT count(*) FROM routes), (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)), (SELECT count(*) FROM routes WHERE id IS NULL)
  UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)), (SELECT count(*) FROM invoices WHERE id IS NULL)
  UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)), (SELECT count(*) FROM invoice_lines WHERE id IS NULL)
  UNION ALL SELECT 'stock_readings', (SELECT count(*) FROM stock_readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_readings)), (SELECT count(*) FROM stock_readings WHERE id IS NULL)
  UNION ALL SELECT 'shipment_orders', (SELECT count(*) FROM shipment_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_orders)), (SELECT count(*) FROM shipment_orders WHERE id IS NULL)
  UNION ALL SELECT 'shipment_details', (SELECT count(*) FROM shipment_details), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_details)), (SELECT count(*) FROM shipment_details WHERE id IS NULL))
SELECT table_name, CAST(r AS BIGINT) AS rows_read, CAST(r - k AS BIGINT) AS rows_repeated, CAST(nk AS BIGINT) AS rows_null_key,
       CAST(k AS BIGINT) AS rows_kept
FROM counts
