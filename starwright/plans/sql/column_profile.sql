-- One branch per column of the raw tables.
profile AS (
  SELECT 'products' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'name' AS column_name, count(*) AS row_count,
         count(*) - count("name") AS null_count, count(DISTINCT "name") AS distinct_count,
         min("name") AS min_value, max("name") AS max_value FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'description' AS column_name, count(*) AS row_count,
         count(*) - count("description") AS null_count, count(DISTINCT "description") AS distinct_count,
         min("description") AS min_value, max("description") AS max_value FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS row_count,
         count(*) - count("category") AS null_count, count(DISTINCT "category") AS distinct_count,
         min("category") AS min_value, max("category") AS max_value FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS row_count,
         count(*) - count("price") AS null_count, count(DISTINCT "price") AS distinct_count,
         CAST(min("price") AS VARCHAR) AS min_value, CAST(max("price") AS VARCHAR) AS max_value FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'updated_at' AS column_name, count(*) AS row_count,
         count(*) - count("updated_at") AS null_count, count(DISTINCT "updated_at") AS distinct_count,
         strftime(min("updated_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("updated_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM products
  UNION ALL
  SELECT 'product_changes' AS table_name, 'change_id' AS column_name, count(*) AS row_count,
         count(*) - count("change_id") AS null_count, count(DISTINCT "change_id") AS distinct_count,
         CAST(min("change_id") AS VARCHAR) AS min_value, CAST(max("change_id") AS VARCHAR) AS max_value FROM product_changes
  UNION ALL
  SELECT 'product_changes' AS table_name, 'product_id' AS column_name, count(*) AS row_count,
         count(*) - count("product_id") AS null_count, count(DISTINCT "product_id") AS distinct_count,
         CAST(min("product_id") AS VARCHAR) AS min_value, CAST(max("product_id") AS VARCHAR) AS max_value FROM product_changes
  UNION ALL
  SELECT 'product_changes' AS table_name, 'changed_at' AS column_name, count(*) AS row_count,
         count(*) - count("changed_at") AS null_count, count(DISTINCT "changed_at") AS distinct_count,
         strftime(min("changed_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("changed_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM product_changes
  UNION ALL
  SELECT 'product_changes' AS table_name, 'name' AS column_name, count(*) AS row_count,
         count(*) - count("name") AS null_count, count(DISTINCT "name") AS distinct_count,
         min("name") AS min_value, max("name") AS max_value FROM product_changes
  UNION ALL
  SELECT 'product_changes' AS table_name, 'description' AS column_name, count(*) AS row_count,
         count(*) - count("description") AS null_count, count(DISTINCT "description") AS distinct_count,
         min("description") AS min_value, max("description") AS max_value FROM product_changes
  UNION ALL
  SELECT 'product_changes' AS table_name, 'category' AS column_name, count(*) AS row_count,
         count(*) - count("category") AS null_count, count(DISTINCT "category") AS distinct_count,
         min("category") AS min_value, max("category") AS max_value FROM product_changes
  UNION ALL
  SELECT 'product_changes' AS table_name, 'price' AS column_name, count(*) AS row_count,
         count(*) - count("price") AS null_count, count(DISTINCT "price") AS distinct_count,
         CAST(min("price") AS VARCHAR) AS min_value, CAST(max("price") AS VARCHAR) AS max_value FROM product_changes
  UNION ALL
  SELECT 'customers' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'name' AS column_name, count(*) AS row_count,
         count(*) - count("name") AS null_count, count(DISTINCT "name") AS distinct_count,
         min("name") AS min_value, max("name") AS max_value FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'email' AS column_name, count(*) AS row_count,
         count(*) - count("email") AS null_count, count(DISTINCT "email") AS distinct_count,
         min("email") AS min_value, max("email") AS max_value FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'phone' AS column_name, count(*) AS row_count,
         count(*) - count("phone") AS null_count, count(DISTINCT "phone") AS distinct_count,
         min("phone") AS min_value, max("phone") AS max_value FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'address' AS column_name, count(*) AS row_count,
         count(*) - count("address") AS null_count, count(DISTINCT "address") AS distinct_count,
         min("address") AS min_value, max("address") AS max_value FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'city' AS column_name, count(*) AS row_count,
         count(*) - count("city") AS null_count, count(DISTINCT "city") AS distinct_count,
         min("city") AS min_value, max("city") AS max_value FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'postal_code' AS column_name, count(*) AS row_count,
         count(*) - count("postal_code") AS null_count, count(DISTINCT "postal_code") AS distinct_count,
         min("postal_code") AS min_value, max("postal_code") AS max_value FROM customers
  UNION ALL
  SELECT 'employees' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM employees
  UNION ALL
  SELECT 'employees' AS table_name, 'name' AS column_name, count(*) AS row_count,
         count(*) - count("name") AS null_count, count(DISTINCT "name") AS distinct_count,
         min("name") AS min_value, max("name") AS max_value FROM employees
  UNION ALL
  SELECT 'employees' AS table_name, 'job_title' AS column_name, count(*) AS row_count,
         count(*) - count("job_title") AS null_count, count(DISTINCT "job_title") AS distinct_count,
         min("job_title") AS min_value, max("job_title") AS max_value FROM employees
  UNION ALL
  SELECT 'employees' AS table_name, 'email' AS column_name, count(*) AS row_count,
         count(*) - count("email") AS null_count, count(DISTINCT "email") AS distinct_count,
         min("email") AS min_value, max("email") AS max_value FROM employees
  UNION ALL
  SELECT 'employees' AS table_name, 'phone' AS column_name, count(*) AS row_count,
         count(*) - count("phone") AS null_count, count(DISTINCT "phone") AS distinct_count,
         min("phone") AS min_value, max("phone") AS max_value FROM employees
  UNION ALL
  SELECT 'employees' AS table_name, 'hired_at' AS column_name, count(*) AS row_count,
         count(*) - count("hired_at") AS null_count, count(DISTINCT "hired_at") AS distinct_count,
         strftime(min("hired_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("hired_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM employees
  UNION ALL
  SELECT 'suppliers' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM suppliers
  UNION ALL
  SELECT 'suppliers' AS table_name, 'name' AS column_name, count(*) AS row_count,
         count(*) - count("name") AS null_count, count(DISTINCT "name") AS distinct_count,
         min("name") AS min_value, max("name") AS max_value FROM suppliers
  UNION ALL
  SELECT 'suppliers' AS table_name, 'contact' AS column_name, count(*) AS row_count,
         count(*) - count("contact") AS null_count, count(DISTINCT "contact") AS distinct_count,
         min("contact") AS min_value, max("contact") AS max_value FROM suppliers
  UNION ALL
  SELECT 'suppliers' AS table_name, 'phone' AS column_name, count(*) AS row_count,
         count(*) - count("phone") AS null_count, count(DISTINCT "phone") AS distinct_count,
         min("phone") AS min_value, max("phone") AS max_value FROM suppliers
  UNION ALL
  SELECT 'suppliers' AS table_name, 'address' AS column_name, count(*) AS row_count,
         count(*) - count("address") AS null_count, count(DISTINCT "address") AS distinct_count,
         min("address") AS min_value, max("address") AS max_value FROM suppliers
  UNION ALL
  SELECT 'carriers' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM carriers
  UNION ALL
  SELECT 'carriers' AS table_name, 'name' AS column_name, count(*) AS row_count,
         count(*) - count("name") AS null_count, count(DISTINCT "name") AS distinct_count,
         min("name") AS min_value, max("name") AS max_value FROM carriers
  UNION ALL
  SELECT 'carriers' AS table_name, 'contact' AS column_name, count(*) AS row_count,
         count(*) - count("contact") AS null_count, count(DISTINCT "contact") AS distinct_count,
         min("contact") AS min_value, max("contact") AS max_value FROM carriers
  UNION ALL
  SELECT 'carriers' AS table_name, 'phone' AS column_name, count(*) AS row_count,
         count(*) - count("phone") AS null_count, count(DISTINCT "phone") AS distinct_count,
         min("phone") AS min_value, max("phone") AS max_value FROM carriers
  UNION ALL
  SELECT 'carriers' AS table_name, 'email' AS column_name, count(*) AS row_count,
         count(*) - count("email") AS null_count, count(DISTINCT "email") AS distinct_count,
         min("email") AS min_value, max("email") AS max_value FROM carriers
  UNION ALL
  SELECT 'routes' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM routes
  UNION ALL
  SELECT 'routes' AS table_name, 'carrier_id' AS column_name, count(*) AS row_count,
         count(*) - count("carrier_id") AS null_count, count(DISTINCT "carrier_id") AS distinct_count,
         CAST(min("carrier_id") AS VARCHAR) AS min_value, CAST(max("carrier_id") AS VARCHAR) AS max_value FROM routes
  UNION ALL
  SELECT 'routes' AS table_name, 'origin' AS column_name, count(*) AS row_count,
         count(*) - count("origin") AS null_count, count(DISTINCT "origin") AS distinct_count,
         min("origin") AS min_value, max("origin") AS max_value FROM routes
  UNION ALL
  SELECT 'routes' AS table_name, 'destination' AS column_name, count(*) AS row_count,
         count(*) - count("destination") AS null_count, count(DISTINCT "destination") AS distinct_count,
         min("destination") AS min_value, max("destination") AS max_value FROM routes
  UNION ALL
  SELECT 'routes' AS table_name, 'est_hours' AS column_name, count(*) AS row_count,
         count(*) - count("est_hours") AS null_count, count(DISTINCT "est_hours") AS distinct_count,
         CAST(min("est_hours") AS VARCHAR) AS min_value, CAST(max("est_hours") AS VARCHAR) AS max_value FROM routes
  UNION ALL
  SELECT 'invoices' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM invoices
  UNION ALL
  SELECT 'invoices' AS table_name, 'sold_at' AS column_name, count(*) AS row_count,
         count(*) - count("sold_at") AS null_count, count(DISTINCT "sold_at") AS distinct_count,
         strftime(min("sold_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("sold_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM invoices
  UNION ALL
  SELECT 'invoices' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
         count(*) - count("customer_id") AS null_count, count(DISTINCT "customer_id") AS distinct_count,
         CAST(min("customer_id") AS VARCHAR) AS min_value, CAST(max("customer_id") AS VARCHAR) AS max_value FROM invoices
  UNION ALL
  SELECT 'invoices' AS table_name, 'employee_id' AS column_name, count(*) AS row_count,
         count(*) - count("employee_id") AS null_count, count(DISTINCT "employee_id") AS distinct_count,
         CAST(min("employee_id") AS VARCHAR) AS min_value, CAST(max("employee_id") AS VARCHAR) AS max_value FROM invoices
  UNION ALL
  SELECT 'invoices' AS table_name, 'total' AS column_name, count(*) AS row_count,
         count(*) - count("total") AS null_count, count(DISTINCT "total") AS distinct_count,
         CAST(min("total") AS VARCHAR) AS min_value, CAST(max("total") AS VARCHAR) AS max_value FROM invoices
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'invoice_id' AS column_name, count(*) AS row_count,
         count(*) - count("invoice_id") AS null_count, count(DISTINCT "invoice_id") AS distinct_count,
         CAST(min("invoice_id") AS VARCHAR) AS min_value, CAST(max("invoice_id") AS VARCHAR) AS max_value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'product_id' AS column_name, count(*) AS row_count,
         count(*) - count("product_id") AS null_count, count(DISTINCT "product_id") AS distinct_count,
         CAST(min("product_id") AS VARCHAR) AS min_value, CAST(max("product_id") AS VARCHAR) AS max_value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'quantity' AS column_name, count(*) AS row_count,
         count(*) - count("quantity") AS null_count, count(DISTINCT "quantity") AS distinct_count,
         CAST(min("quantity") AS VARCHAR) AS min_value, CAST(max("quantity") AS VARCHAR) AS max_value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'unit_price' AS column_name, count(*) AS row_count,
         count(*) - count("unit_price") AS null_count, count(DISTINCT "unit_price") AS distinct_count,
         CAST(min("unit_price") AS VARCHAR) AS min_value, CAST(max("unit_price") AS VARCHAR) AS max_value FROM invoice_lines
  UNION ALL
  SELECT 'stock_readings' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM stock_readings
  UNION ALL
  SELECT 'stock_readings' AS table_name, 'product_id' AS column_name, count(*) AS row_count,
         count(*) - count("product_id") AS null_count, count(DISTINCT "product_id") AS distinct_count,
         CAST(min("product_id") AS VARCHAR) AS min_value, CAST(max("product_id") AS VARCHAR) AS max_value FROM stock_readings
  UNION ALL
  SELECT 'stock_readings' AS table_name, 'quantity' AS column_name, count(*) AS row_count,
         count(*) - count("quantity") AS null_count, count(DISTINCT "quantity") AS distinct_count,
         CAST(min("quantity") AS VARCHAR) AS min_value, CAST(max("quantity") AS VARCHAR) AS max_value FROM stock_readings
  UNION ALL
  SELECT 'stock_readings' AS table_name, 'updated_at' AS column_name, count(*) AS row_count,
         count(*) - count("updated_at") AS null_count, count(DISTINCT "updated_at") AS distinct_count,
         strftime(min("updated_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("updated_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM stock_readings
  UNION ALL
  SELECT 'shipment_orders' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM shipment_orders
  UNION ALL
  SELECT 'shipment_orders' AS table_name, 'sale_id' AS column_name, count(*) AS row_count,
         count(*) - count("sale_id") AS null_count, count(DISTINCT "sale_id") AS distinct_count,
         CAST(min("sale_id") AS VARCHAR) AS min_value, CAST(max("sale_id") AS VARCHAR) AS max_value FROM shipment_orders
  UNION ALL
  SELECT 'shipment_orders' AS table_name, 'shipped_at' AS column_name, count(*) AS row_count,
         count(*) - count("shipped_at") AS null_count, count(DISTINCT "shipped_at") AS distinct_count,
         strftime(min("shipped_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("shipped_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM shipment_orders
  UNION ALL
  SELECT 'shipment_orders' AS table_name, 'status' AS column_name, count(*) AS row_count,
         count(*) - count("status") AS null_count, count(DISTINCT "status") AS distinct_count,
         min("status") AS min_value, max("status") AS max_value FROM shipment_orders
  UNION ALL
  SELECT 'shipment_orders' AS table_name, 'method' AS column_name, count(*) AS row_count,
         count(*) - count("method") AS null_count, count(DISTINCT "method") AS distinct_count,
         min("method") AS min_value, max("method") AS max_value FROM shipment_orders
  UNION ALL
  SELECT 'shipment_orders' AS table_name, 'delivered_at' AS column_name, count(*) AS row_count,
         count(*) - count("delivered_at") AS null_count, count(DISTINCT "delivered_at") AS distinct_count,
         strftime(min("delivered_at"), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max("delivered_at"), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM shipment_orders
  UNION ALL
  SELECT 'shipment_details' AS table_name, 'id' AS column_name, count(*) AS row_count,
         count(*) - count("id") AS null_count, count(DISTINCT "id") AS distinct_count,
         CAST(min("id") AS VARCHAR) AS min_value, CAST(max("id") AS VARCHAR) AS max_value FROM shipment_details
  UNION ALL
  SELECT 'shipment_details' AS table_name, 'shipment_id' AS column_name, count(*) AS row_count,
         count(*) - count("shipment_id") AS null_count, count(DISTINCT "shipment_id") AS distinct_count,
         CAST(min("shipment_id") AS VARCHAR) AS min_value, CAST(max("shipment_id") AS VARCHAR) AS max_value FROM shipment_details
  UNION ALL
  SELECT 'shipment_details' AS table_name, 'city' AS column_name, count(*) AS row_count,
         count(*) - count("city") AS null_count, count(DISTINCT "city") AS distinct_count,
         min("city") AS min_value, max("city") AS max_value FROM shipment_details
  UNION ALL
  SELECT 'shipment_details' AS table_name, 'postal_code' AS column_name, count(*) AS row_count,
         count(*) - count("postal_code") AS null_count, count(DISTINCT "postal_code") AS distinct_count,
         min("postal_code") AS min_value, max("postal_code") AS max_value FROM shipment_details
)
SELECT table_name, column_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       CAST(CASE WHEN row_count = 0 THEN NULL ELSE round(CAST(null_count AS DECIMAL(38,6)) * 100 / row_count, 2) END AS DECIMAL(5,2)) AS null_pct,
       CAST(distinct_count AS BIGINT) AS distinct_count, min_value, max_value
FROM profile
