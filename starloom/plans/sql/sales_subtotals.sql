SELECT country_code, store_type, category, grouping(country_code) = 1 AS all_countries, grouping(store_type) = 1 AS all_store_types,
    grouping(category) = 1 AS all_categories, CAST(round(coalesce(sum(line_sales), 0), 2) AS DOUBLE) AS total_sales,
    CAST(sum(product_quantity) AS BIGINT) AS units, count(*) AS lines
FROM enriched_order_lines GROUP BY CUBE (country_code, store_type, category) HAVING count(*) > 0
