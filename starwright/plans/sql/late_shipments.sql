SELECT source_shipment_id AS shipment_id, carrier_id, ship_date_key, est_date_key, delivery_date_key,
       CAST(date_diff('day', strptime(CAST(est_date_key AS VARCHAR), '%Y%m%d'),
                      strptime(CAST(delivery_date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS days_late
FROM unique_orders
WHERE delivery_date_key IS NOT NULL AND delivery_date_key > est_date_key
