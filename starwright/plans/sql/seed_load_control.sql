marks AS (
  SELECT 'dim_customer' AS table_name, TIMESTAMP '2023-01-01 00:00:00' AS last_loaded_at, max(customer_id) AS last_id,
         count(*) AS rows_inserted FROM dim_customer
  UNION ALL SELECT 'dim_product', TIMESTAMP '2023-01-01 00:00:00', max(product_id), count(*) FROM dim_product
  UNION ALL SELECT 'fact_inventory', coalesce((SELECT max(updated_at) FROM inventory_rows WHERE quantity IS NOT NULL),
                                              TIMESTAMP '2023-01-01 00:00:00'), CAST(NULL AS BIGINT), count(*) FROM fact_inventory
  UNION ALL SELECT 'fact_sales', TIMESTAMP '2023-01-01 00:00:00', max(source_line_id), count(*) FROM fact_sales
  UNION ALL SELECT 'fact_shipments', TIMESTAMP '2023-01-01 00:00:00', max(source_shipment_id), count(*) FROM shipments_fanout)
SELECT table_name, last_loaded_at, CAST(last_id AS BIGINT) AS last_id, CAST(rows_inserted AS BIGINT) AS rows_inserted,
       CAST(0 AS BIGINT) AS rows_updated, TIMESTAMP '2023-01-01 00:00:00' AS run_at
FROM marks
