SELECT row_index, product_name, weight, category, product_code, count(*) OVER (PARTITION BY product_name, weight, category, product_code) > 1 AS is_duplicate FROM load_products
