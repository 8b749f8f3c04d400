SELECT product_code, CAST(count(*) AS BIGINT) AS catalog_rows FROM load_products p
WHERE product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_orders o WHERE o.product_code = p.product_code)
GROUP BY product_code
