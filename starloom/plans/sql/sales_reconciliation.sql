WITH priced AS (
    SELECT o.date_uuid, o.product_quantity * p.product_price AS s FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code),
dated AS (SELECT p.s FROM priced p JOIN dim_date_times d ON p.date_uuid = d.date_uuid)
SELECT CAST(round((SELECT coalesce(sum(s), 0) FROM priced), 2) AS DOUBLE) AS priced_sales,
    CAST(round((SELECT coalesce(sum(s), 0) FROM dated), 2) AS DOUBLE) AS dated_sales,
    CAST(round((SELECT coalesce(sum(s), 0) FROM priced WHERE date_uuid IS NULL), 2) AS DOUBLE) AS undated_sales,
    CAST((SELECT count(*) FROM priced) AS BIGINT) AS priced_lines,
    CAST((SELECT count(*) FROM dated) AS BIGINT) AS dated_lines
