SELECT d.month, CAST(round(sum(o.product_quantity * p.product_price), 2) AS DOUBLE) AS total_sales
FROM dim_orders o JOIN dim_date_times d ON o.date_uuid = d.date_uuid JOIN dim_products p ON o.product_code = p.product_code
GROUP BY d.month ORDER BY total_sales DESC
