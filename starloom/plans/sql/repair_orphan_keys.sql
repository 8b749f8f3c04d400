SELECT * FROM dim_orders
