SELECT * FROM load_products
