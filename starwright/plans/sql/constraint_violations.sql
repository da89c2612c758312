v AS (
  SELECT 'products' AS table_name, id AS row_id, 'key' AS rule, 'id' AS column_name FROM products GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'customers', id, 'key', 'id' FROM customers GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'invoice_lines', id, 'key', 'id' FROM invoice_lines GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'invoices', id, 'key', 'id' FROM invoices GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'products', id, 'not_null', 'name' FROM products WHERE name IS NULL
  UNION ALL SELECT 'products', id, 'not_null', 'category' FROM products WHERE category IS NULL
  UNION ALL SELECT 'products', id, 'not_null', 'price' FROM products WHERE price IS NULL
  UNION ALL SELECT 'products', id, 'length', 'name' FROM products WHERE length(name) > 255
  UNION ALL SELECT 'products', id, 'length', 'category' FROM products WHERE length(category) > 100
  UNION ALL SELECT 'customers', id, 'not_null', 'name' FROM customers WHERE name IS NULL
  UNION ALL SELECT 'customers', id, 'length', 'name' FROM customers WHERE length(name) > 255
  UNION ALL SELECT 'customers', id, 'length', 'email' FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'customers', id, 'length', 'phone' FROM customers WHERE length(phone) > 50
  UNION ALL SELECT 'customers', id, 'length', 'city' FROM customers WHERE length(city) > 100
  UNION ALL SELECT 'customers', id, 'length', 'postal_code' FROM customers WHERE length(postal_code) > 20
  UNION ALL SELECT 'invoice_lines', id, 'not_null', 'quantity' FROM invoice_lines WHERE quantity IS NULL
  UNION ALL SELECT 'invoice_lines', id, 'not_null', 'unit_price' FROM invoice_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'invoice_lines', id, 'foreign_key', 'product_id' FROM invoice_lines
            WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'invoice_lines', id, 'foreign_key', 'invoice_id' FROM invoice_lines
            WHERE invoice_id NOT IN (SELECT id FROM invoices))
SELECT DISTINCT table_name, row_id, rule, column_name FROM v
