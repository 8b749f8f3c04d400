SELECT CAST(substr("timestamp", 1, 2) AS INTEGER) AS hour, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(count(*) AS BIGINT) AS lines FROM enriched_order_lines GROUP BY 1
