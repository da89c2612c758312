SELECT * FROM dim_ship_status
