SELECT sale_date, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(count(*) AS BIGINT) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units FROM (
    SELECT *, try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE AS sale_date FROM enriched_order_lines
    WHERE TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999)
WHERE sale_date IS NOT NULL GROUP BY sale_date
