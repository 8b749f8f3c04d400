SELECT * FROM product_weights
