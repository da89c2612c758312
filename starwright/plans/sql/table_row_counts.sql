counts AS (
  SELECT 'dim_date' AS table_name, 'Dimensión' AS kind, count(*) AS row_count FROM dim_date
  UNION ALL SELECT 'dim_product', 'Dimensión', count(*) FROM dim_product
  UNION ALL SELECT 'dim_customer', 'Dimensión', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_employee', 'Dimensión', count(*) FROM dim_employee
  UNION ALL SELECT 'dim_supplier', 'Dimensión', count(*) FROM dim_supplier
  UNION ALL SELECT 'dim_carrier', 'Dimensión', count(*) FROM dim_carrier
  UNION ALL SELECT 'dim_location', 'Dimensión', count(*) FROM location_rows
  UNION ALL SELECT 'dim_ship_status', 'Dimensión', count(*) FROM dim_ship_status
  UNION ALL SELECT 'fact_sales', 'Hecho', count(*) FROM fact_sales
  UNION ALL SELECT 'fact_inventory', 'Hecho', count(*) FROM fact_inventory
  UNION ALL SELECT 'fact_shipments', 'Hecho', count(*) FROM shipments_fanout)
SELECT table_name, kind, row_count,
       CAST(row_number() OVER (ORDER BY CASE WHEN kind = 'Dimensión' THEN 0 ELSE 1 END, table_name) AS INTEGER) AS rank
FROM counts
