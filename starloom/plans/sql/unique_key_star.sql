WITH priced AS (SELECT product_code, arg_max(coalesce(product_price, 0), row_index) AS price FROM dim_products WHERE product_code IS NOT NULL GROUP BY product_code),
keys AS (
    SELECT 'dim_users' AS table_name, user_uuid AS key_value FROM dim_users
    UNION ALL SELECT 'dim_card_details', card_number FROM dim_card_details
    UNION ALL SELECT 'dim_store_details', store_code FROM dim_store_details
    UNION ALL SELECT 'dim_products', product_code FROM dim_products
    UNION ALL SELECT 'dim_date_times', date_uuid FROM dim_date_times
)
SELECT table_name, count(DISTINCT key_value) AS row_count, count(*) - count(DISTINCT key_value) AS removed_rows, CAST(NULL AS DOUBLE) AS total_sales
FROM keys GROUP BY table_name
UNION ALL
SELECT 'dim_orders', count(*), 0, CAST(round(coalesce(sum(product_quantity * price), 0), 2) AS DOUBLE)
FROM dim_orders LEFT JOIN priced USING (product_code)
