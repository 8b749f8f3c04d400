SELECT country_code, CAST(sales_rank AS INTEGER) AS sales_rank, product_code, CAST(round(sales, 2) AS DOUBLE) AS total_sales FROM (
    SELECT country_code, product_code, coalesce(sum(line_sales), 0) AS sales,
        row_number() OVER (PARTITION BY country_code ORDER BY coalesce(sum(line_sales), 0) DESC, product_code ASC) AS sales_rank
    FROM enriched_order_lines GROUP BY country_code, product_code
) WHERE sales_rank <= 5
