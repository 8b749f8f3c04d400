SELECT o.product_code, CAST(count(*) AS BIGINT) AS lines, CAST(sum(o.product_quantity) AS BIGINT) AS units
FROM load_orders o WHERE o.product_code IN (SELECT product_code FROM load_products WHERE NOT still_available)
GROUP BY o.product_code
