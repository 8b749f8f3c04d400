SELECT store_code, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(sum(product_quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines FROM enriched_order_lines GROUP BY store_code
