SELECT * FROM load_orders
