SELECT country_code, store_code, CAST(round(sales, 2) AS DOUBLE) AS total_sales, CAST(rank() OVER (PARTITION BY country_code ORDER BY sales DESC) AS INTEGER) AS sales_rank FROM (
    SELECT country_code, store_code, coalesce(sum(line_sales), 0) AS sales FROM enriched_order_lines GROUP BY country_code, store_code)
