-- Warehouse tables restated in DuckDB SQL over the raw tables, load time 2023-01-01 00:00:00.
-- fold(x): comparison form ignoring case and trailing spaces, composed and decomposed accents equal.
calendar AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-01-01', DATE '2027-01-02', INTERVAL 1 DAY) t(d)
),
dim_date AS (
  SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
         CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(month(date) AS INTEGER) AS month,
         ['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'][month(date)] AS month_name,
         CAST((dayofyear(date) + dayofweek(date_trunc('year', date)) + 1 - 2) // 7 + 1 AS INTEGER) AS week,
         CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday,
         ['domingo','lunes','martes','miércoles','jueves','viernes','sábado'][dayofweek(date) + 1] AS weekday_name,
         (month(date) * 100 + day(date)) IN (101, 501, 720, 1225) AS is_holiday,
         'Trimestre ' || quarter(date) || ' de ' || year(date) AS quarter_name
  FROM calendar
),
p_std AS (
  SELECT *, CASE
      WHEN contains(lower(nfc_normalize(category)), 'lectron') THEN 'Electrónicos'
      WHEN contains(lower(nfc_normalize(category)), 'lectrod') THEN 'Electrodomésticos'
      WHEN contains(lower(nfc_normalize(category)), 'mueb') OR contains(lower(nfc_normalize(category)), 'mobil') THEN 'Muebles'
      WHEN contains(lower(nfc_normalize(category)), 'celul') OR contains(lower(nfc_normalize(category)), 'movil')
        OR contains(lower(nfc_normalize(category)), 'móvil') OR contains(lower(nfc_normalize(category)), 'phone') THEN 'Celulares'
      WHEN contains(lower(nfc_normalize(category)), 'comp') OR contains(lower(nfc_normalize(category)), 'laptop')
        OR contains(lower(nfc_normalize(category)), 'pc') THEN 'Computadores'
      ELSE category END AS std_category
  FROM (SELECT DISTINCT * FROM products)
),
dim_product AS (
  SELECT id AS product_id, 'P-' || id AS product_key, name AS product_name, description,
         std_category AS category,
         CAST(CASE WHEN price < 1000 AND lower(rtrim(nfc_normalize(std_category))) = 'electrónicos' THEN 50000
                   WHEN price > 10000000 THEN 5000000 ELSE price END AS DECIMAL(18,2)) AS price,
         TIMESTAMP '2023-01-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS modified_at, TRUE AS is_active
  FROM p_std WHERE name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
),
dim_customer AS (
  SELECT id AS customer_id, 'C-' || id AS customer_key, name AS customer_name, lower(email) AS email,
         replace(replace(replace(replace(replace(phone, ' ', ''), '-', ''), '(', ''), ')', ''), '.', '') AS phone,
         address,
         CASE WHEN contains(lower(nfc_normalize(city)), 'bogot') OR contains(lower(nfc_normalize(city)), 'bta') THEN 'Bogotá'
              WHEN contains(lower(nfc_normalize(city)), 'medell') THEN 'Medellín'
              WHEN lower(rtrim(nfc_normalize(city))) = 'cali' OR contains(lower(nfc_normalize(city)), 'santiago de cali') THEN 'Cali'
              WHEN contains(lower(nfc_normalize(city)), 'barranq') THEN 'Barranquilla'
              WHEN contains(lower(nfc_normalize(city)), 'cartag') THEN 'Cartagena'
              ELSE city END AS city,
         postal_code, 'Colombia' AS country,
         TIMESTAMP '2023-01-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS modified_at, TRUE AS is_active
  FROM (SELECT DISTINCT * FROM customers) WHERE name IS NOT NULL
),
dim_employee AS (
  SELECT id AS employee_id, 'E-' || id AS employee_key, name AS employee_name, job_title, email, phone, hired_at,
         TIMESTAMP '2023-01-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS modified_at, TRUE AS is_active
  FROM (SELECT DISTINCT * FROM employees) WHERE name IS NOT NULL AND job_title IS NOT NULL
),
dim_supplier AS (
  SELECT id AS supplier_id, 'PR-' || id AS supplier_key, name AS supplier_name, contact, phone, address,
         TIMESTAMP '2023-01-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS modified_at, TRUE AS is_active
  FROM (SELECT DISTINCT * FROM suppliers) WHERE name IS NOT NULL
),
dim_carrier AS (
  SELECT id AS carrier_id, 'T-' || id AS carrier_key, name AS carrier_name, contact, phone, email,
         TIMESTAMP '2023-01-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS modified_at, TRUE AS is_active
  FROM (SELECT DISTINCT * FROM carriers) WHERE name IS NOT NULL
),
dim_ship_status AS (
  SELECT CAST(status_id AS INTEGER) AS status_id, status_name, description,
         TIMESTAMP '2023-01-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS modified_at
  FROM (VALUES (1, 'En preparación', 'El pedido está siendo preparado para su envío'),
               (2, 'En tránsito', 'El pedido se encuentra en ruta hacia su destino'),
               (3, 'Entregado', 'El pedido ha sido entregado satisfactoriamente al cliente'),
               (4, 'Retrasado', 'El envío está experimentando demoras'),
               (5, 'Cancelado', 'El envío ha sido cancelado')) v(status_id, status_name, description)
),
sales_heads AS (
  SELECT id AS source_sale_id, sold_at, customer_id, employee_id FROM invoices
  WHERE CAST(sold_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2027-01-01'
    AND customer_id IN (SELECT customer_id FROM dim_customer)
    AND employee_id IN (SELECT employee_id FROM dim_employee)
),
sales_rows AS (
  SELECT l.*, h.* FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN sales_heads h ON l.invoice_id = h.source_sale_id
  WHERE l.product_id IN (SELECT product_id FROM dim_product)
),
fact_sales AS (
  SELECT id AS sales_fact_id, CAST(strftime(sold_at, '%Y%m%d') AS INTEGER) AS date_key, product_id, customer_id,
         employee_id, quantity, unit_price, CAST(0 AS DECIMAL(18,2)) AS discount,
         CAST(CAST(quantity AS DECIMAL(38,2)) * unit_price AS DECIMAL(18,2)) AS total,
         source_sale_id, id AS source_line_id, TIMESTAMP '2023-01-01 00:00:00' AS loaded_at
  FROM sales_rows WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
),
inventory_rows AS (
  SELECT * FROM (SELECT DISTINCT * FROM stock_readings)
  WHERE CAST(updated_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2027-01-01'
    AND product_id IN (SELECT product_id FROM dim_product)
),
fact_inventory AS (
  SELECT id AS inventory_fact_id, CAST(strftime(updated_at, '%Y%m%d') AS INTEGER) AS date_key, product_id,
         CAST(CASE WHEN quantity < 0 THEN 0 WHEN quantity > 1000 THEN 100 ELSE quantity END AS INTEGER) AS quantity,
         id AS source_inventory_id, TIMESTAMP '2023-01-01 00:00:00' AS loaded_at
  FROM inventory_rows WHERE quantity IS NOT NULL
),
milestones AS (
  SELECT id AS shipment_id,
         CAST(CASE WHEN lower(rtrim(nfc_normalize(status))) = 'en preparación' THEN 1
                   WHEN lower(rtrim(nfc_normalize(status))) = 'en tránsito' THEN 2
                   WHEN lower(rtrim(nfc_normalize(status))) = 'entregado' THEN 3 ELSE 1 END AS INTEGER) AS status_id,
         shipped_at, delivered_at
  FROM (SELECT DISTINCT * FROM shipment_orders)
),
delivery_milestones AS (
  SELECT shipment_id, status_id,
         CAST(CASE WHEN status_id = 3 AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL
                    AND CAST(delivered_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2027-01-01'
                   THEN strftime(delivered_at, '%Y%m%d') END AS INTEGER) AS delivery_date_key,
         CAST(CASE WHEN status_id = 3 AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL
                   THEN trunc((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0) END AS INTEGER) AS actual_hours
  FROM milestones
),
location_rows AS (
  SELECT DISTINCT lower(rtrim(nfc_normalize(city))) AS ck, postal_code FROM shipment_details WHERE city IS NOT NULL
  UNION ALL
  SELECT DISTINCT ck, CAST(NULL AS VARCHAR) FROM (
    SELECT lower(rtrim(nfc_normalize(c))) AS ck FROM (SELECT origin AS c FROM routes UNION ALL SELECT destination FROM routes)
    WHERE c IS NOT NULL)
  WHERE ck NOT IN (SELECT lower(rtrim(nfc_normalize(city))) FROM shipment_details WHERE city IS NOT NULL)
),
loc_cities AS (SELECT DISTINCT ck FROM location_rows),
ship_routes AS (
  SELECT o.id AS source_shipment_id, o.sale_id, o.shipped_at, o.method, r.id AS source_route_id, r.carrier_id,
         r.origin, r.est_hours, o.shipped_at + r.est_hours * INTERVAL 1 HOUR AS est_ts
  FROM (SELECT DISTINCT * FROM shipment_orders) o JOIN routes r ON r.carrier_id = o.id % 50 + 1
  WHERE r.carrier_id IN (SELECT carrier_id FROM dim_carrier)
    AND CAST(o.shipped_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2027-01-01'
    AND CAST(o.shipped_at + r.est_hours * INTERVAL 1 HOUR AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2027-01-01'
    AND lower(rtrim(nfc_normalize(r.origin))) IN (SELECT ck FROM loc_cities)
),
ship_lines AS (
  SELECT s.source_shipment_id, s.source_route_id, s.carrier_id, s.method, s.origin,
         CAST(strftime(s.shipped_at, '%Y%m%d') AS INTEGER) AS ship_date_key,
         CAST(strftime(s.est_ts, '%Y%m%d') AS INTEGER) AS est_date_key,
         m.delivery_date_key, m.status_id,
         CAST(CASE WHEN s.est_hours > 168 THEN 72 ELSE s.est_hours END AS INTEGER) AS est_hours,
         CAST(CASE WHEN m.actual_hours IS NOT NULL AND (m.actual_hours < 1 OR m.actual_hours > 240)
                   THEN (CASE WHEN s.est_hours > 168 THEN 72 ELSE s.est_hours END) ELSE m.actual_hours END AS INTEGER) AS actual_hours,
         CAST(CASE WHEN lower(rtrim(nfc_normalize(s.method))) = 'express' THEN s.est_hours * 1000 + 20000
                   ELSE s.est_hours * 500 + 10000 END AS DECIMAL(18,2)) AS cost,
         l.id AS source_line_id, l.product_id, i.customer_id, d.id AS source_detail_id, d.city AS detail_city
  FROM ship_routes s
  JOIN delivery_milestones m ON m.shipment_id = s.source_shipment_id
  JOIN invoices i ON i.id = s.sale_id
  JOIN (SELECT DISTINCT id, invoice_id, product_id FROM invoice_lines) l ON l.invoice_id = i.id
  JOIN shipment_details d ON d.shipment_id = s.source_shipment_id
  WHERE i.customer_id IN (SELECT customer_id FROM dim_customer)
    AND l.product_id IN (SELECT product_id FROM dim_product)
    AND lower(rtrim(nfc_normalize(d.city))) IN (SELECT ck FROM loc_cities)
),
shipments_unique AS (
  SELECT * FROM ship_lines s
  WHERE source_route_id = (SELECT min(source_route_id) FROM ship_routes b WHERE b.source_shipment_id = s.source_shipment_id)
),
shipments_fanout AS (
  SELECT s.* FROM ship_lines s
  JOIN location_rows o ON o.ck = lower(rtrim(nfc_normalize(s.origin)))
  JOIN location_rows d ON d.ck = lower(rtrim(nfc_normalize(s.detail_city)))
),
unique_orders AS (
  SELECT source_shipment_id, min(carrier_id) AS carrier_id, min(ship_date_key) AS ship_date_key,
         min(est_date_key) AS est_date_key, min(delivery_date_key) AS delivery_date_key,
         min(est_hours) AS est_hours, min(actual_hours) AS actual_hours, min(cost) AS cost, min(method) AS method
  FROM shipments_unique GROUP BY source_shipment_id
),
sales_stats AS (
  SELECT CAST(sum(total) AS DECIMAL(38,2)) AS s, count(*) AS n,
         CAST(sum(total) * 100 AS HUGEINT) * 10000 AS micro FROM fact_sales
),
dq_suite AS (
  SELECT 'Integridad Referencial' AS category, 'fact_sales' AS table_name, 'date_key' AS column_name,
         'FK Validation' AS check_type, 'Registros en fact_sales con date_key que no existe en dim_date' AS description,
         count(*) FILTER (WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date)) AS affected_rows,
         'Error' AS fail_status, CAST(NULL AS VARCHAR) AS detail FROM fact_sales
  UNION ALL SELECT 'Integridad Referencial', 'fact_sales', 'product_id', 'FK Validation',
         'Registros en fact_sales con product_id que no existe en dim_product',
         count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)), 'Error', NULL FROM fact_sales
  UNION ALL SELECT 'Integridad Referencial', 'fact_sales', 'customer_id', 'FK Validation',
         'Registros en fact_sales con customer_id que no existe en dim_customer',
         count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)), 'Error', NULL FROM fact_sales
  UNION ALL SELECT 'Integridad Referencial', 'fact_inventory', 'product_id', 'FK Validation',
         'Registros en fact_inventory con product_id que no existe en dim_product',
         count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)), 'Error', NULL FROM fact_inventory
  UNION ALL SELECT 'Integridad Referencial', 'fact_shipments', 'customer_id', 'FK Validation',
         'Registros en fact_shipments con customer_id que no existe en dim_customer',
         count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)), 'Error', NULL FROM shipments_fanout
  UNION ALL SELECT 'Completitud de Datos', 'dim_product', 'product_name', 'NULL Check', 'Nombre de producto ausente o en blanco',
         count(*) FILTER (WHERE product_name IS NULL OR trim(product_name, ' ') = ''), 'Error', NULL FROM dim_product
  UNION ALL SELECT 'Completitud de Datos', 'dim_customer', 'customer_name', 'NULL Check', 'Nombre de cliente ausente o en blanco',
         count(*) FILTER (WHERE customer_name IS NULL OR trim(customer_name, ' ') = ''), 'Error', NULL FROM dim_customer
  UNION ALL SELECT 'Completitud de Datos', 'fact_sales', 'quantity', 'NULL Check', 'Ventas sin cantidad',
         count(*) FILTER (WHERE quantity IS NULL), 'Error', NULL FROM fact_sales
  UNION ALL SELECT 'Lógica de Negocio', 'fact_sales', 'quantity', 'Range Check', 'Ventas con cantidad menor o igual a cero',
         count(*) FILTER (WHERE quantity <= 0), 'Error', NULL FROM fact_sales
  UNION ALL SELECT 'Lógica de Negocio', 'fact_sales', 'unit_price', 'Range Check', 'Ventas con precio unitario menor o igual a cero',
         count(*) FILTER (WHERE unit_price <= 0), 'Error', NULL FROM fact_sales
  UNION ALL SELECT 'Lógica de Negocio', 'fact_inventory', 'quantity', 'Range Check', 'Inventario con cantidad negativa',
         count(*) FILTER (WHERE quantity < 0), 'Advertencia', NULL FROM fact_inventory
  UNION ALL SELECT 'Lógica de Negocio', 'fact_shipments', 'delivery_date_key', 'Date Logic', 'Envíos entregados antes de la fecha de envío',
         count(*) FILTER (WHERE delivery_date_key < ship_date_key), 'Error', NULL FROM shipments_fanout
  UNION ALL SELECT 'Calidad de Datos', 'dim_product', 'product_name', 'Duplicate Check', 'Posibles valores duplicados en nombres de producto',
         count(*) - count(DISTINCT lower(rtrim(nfc_normalize(product_name)))), 'Advertencia', NULL FROM dim_product
),
dq_mean AS (
  SELECT 'Estadísticas' AS category, 'fact_sales' AS table_name, 'total' AS column_name, 'Stats Check' AS check_type,
         CASE WHEN n = 0 THEN 'Éxito' WHEN s < 10000 * n OR s > 10000000 * n THEN 'Advertencia' ELSE 'Éxito' END AS status,
         CASE WHEN n = 0 THEN 'Verificación de promedio de ventas: sin ventas'
              ELSE 'Verificación de promedio de ventas: ' || (CASE WHEN micro < 0 THEN '-' ELSE '' END)
                   || CAST(((2 * abs(micro) + n) // (2 * n)) // 1000000 AS VARCHAR) || '.'
                   || lpad(CAST(((2 * abs(micro) + n) // (2 * n)) % 1000000 AS VARCHAR), 6, '0') END AS description,
         CAST(n AS BIGINT) AS affected_rows, CAST(NULL AS VARCHAR) AS detail
  FROM sales_stats
),
dq_distribution AS (
  SELECT 'Distribución de Datos' AS category, 'dim_product' AS table_name, 'category' AS column_name,
         'Distribution Check' AS check_type, 'Informativo' AS status,
         'Distribución de productos por categoría' AS description, count(*) AS affected_rows,
         'Categoría: ' || min(category) || ' - Cantidad: ' || count(*) AS detail
  FROM dim_product GROUP BY lower(rtrim(nfc_normalize(category)))
),
dq_results AS (
  SELECT TIMESTAMP '2023-01-01 00:00:00' AS checked_at, category, table_name, column_name, check_type,
         CASE WHEN affected_rows > 0 THEN fail_status ELSE 'Éxito' END AS status, description,
         CAST(affected_rows AS BIGINT) AS affected_rows, detail FROM dq_suite
  UNION ALL SELECT TIMESTAMP '2023-01-01 00:00:00', category, table_name, column_name, check_type, status, description,
         affected_rows, detail FROM dq_mean
  UNION ALL SELECT TIMESTAMP '2023-01-01 00:00:00', category, table_name, column_name, check_type, status, description,
         CAST(affected_rows AS BIGINT), detail FROM dq_distribution
),
change_std AS (
  SELECT *, CASE
      WHEN contains(lower(nfc_normalize(category)), 'lectron') THEN 'Electrónicos'
      WHEN contains(lower(nfc_normalize(category)), 'lectrod') THEN 'Electrodomésticos'
      WHEN contains(lower(nfc_normalize(category)), 'mueb') OR contains(lower(nfc_normalize(category)), 'mobil') THEN 'Muebles'
      WHEN contains(lower(nfc_normalize(category)), 'celul') OR contains(lower(nfc_normalize(category)), 'movil')
        OR contains(lower(nfc_normalize(category)), 'móvil') OR contains(lower(nfc_normalize(category)), 'phone') THEN 'Celulares'
      WHEN contains(lower(nfc_normalize(category)), 'comp') OR contains(lower(nfc_normalize(category)), 'laptop')
        OR contains(lower(nfc_normalize(category)), 'pc') THEN 'Computadores'
      ELSE category END AS std_category
  FROM (SELECT DISTINCT * FROM product_changes)
),
changes_clean AS (
  SELECT change_id, product_id, changed_at, name, description, std_category AS category,
         CAST(CASE WHEN price < 1000 AND lower(rtrim(nfc_normalize(std_category))) = 'electrónicos' THEN 50000
                   WHEN price > 10000000 THEN 5000000 ELSE price END AS DECIMAL(18,2)) AS price
  FROM change_std
),
