keys AS (
  SELECT 'dim_product' AS table_name, CAST(product_id AS VARCHAR) AS key_text,
         row_number() OVER (ORDER BY product_id) AS position FROM dim_product
  UNION ALL SELECT 'dim_customer', CAST(customer_id AS VARCHAR), row_number() OVER (ORDER BY customer_id) FROM dim_customer
  UNION ALL SELECT 'dim_date', CAST(date_key AS VARCHAR), row_number() OVER (ORDER BY date_key) FROM dim_date
  UNION ALL SELECT 'fact_sales', CAST(source_line_id AS VARCHAR), row_number() OVER (ORDER BY source_line_id) FROM fact_sales
  UNION ALL SELECT 'fact_inventory', CAST(source_inventory_id AS VARCHAR),
                   row_number() OVER (ORDER BY source_inventory_id) FROM fact_inventory
  UNION ALL SELECT 'fact_shipments',
                   source_shipment_id || '/' || source_line_id || '/' || source_detail_id || '/' || source_route_id,
                   row_number() OVER (ORDER BY source_shipment_id, source_line_id, source_detail_id, source_route_id)
            FROM shipments_fanout)
SELECT table_name, CAST(position AS INTEGER) AS position, key_text FROM keys WHERE position <= 3
