SELECT 'DE' AS country_code, s.store_type, CAST(round(sum(o.product_quantity * p.product_price), 2) AS DOUBLE) AS total_sales
FROM dim_orders o JOIN dim_store_details s ON o.store_code = s.store_code AND s.country_code = 'DE'
JOIN dim_products p ON o.product_code = p.product_code
GROUP BY s.store_type ORDER BY total_sales ASC
