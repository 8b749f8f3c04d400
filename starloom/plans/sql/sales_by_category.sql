SELECT category, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(sum(product_quantity) AS BIGINT) AS units FROM enriched_order_lines GROUP BY category ORDER BY total_sales DESC
