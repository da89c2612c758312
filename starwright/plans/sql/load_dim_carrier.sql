SELECT * FROM dim_carrier
