SELECT * FROM fact_inventory
