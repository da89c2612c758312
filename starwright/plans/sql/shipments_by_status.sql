per AS (SELECT st.status_name, count(*) AS shipments,
               sum(date_diff('day', sd.date, dd.date)) AS days
        FROM shipments_fanout f
        JOIN dim_date sd ON sd.date_key = f.ship_date_key
        JOIN dim_date dd ON dd.date_key = f.delivery_date_key
        JOIN dim_ship_status st ON st.status_id = f.status_id
        GROUP BY st.status_name)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, status_name) AS INTEGER) AS rank, status_name, shipments,
       CAST(trunc(days / shipments) AS INTEGER) AS mean_days
FROM per
