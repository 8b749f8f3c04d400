SELECT 'dim_users' AS table_name, 'user_uuid' AS key_column, CAST(count(*) FILTER (WHERE user_uuid IS NULL) AS BIGINT) AS null_rows FROM load_users
UNION ALL SELECT 'dim_card_details', 'card_number', CAST(count(*) FILTER (WHERE card_number IS NULL) AS BIGINT) FROM load_card_details
UNION ALL SELECT 'dim_store_details', 'store_code', CAST(count(*) FILTER (WHERE store_code IS NULL) AS BIGINT) FROM load_store_details
UNION ALL SELECT 'dim_products', 'product_code', CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) FROM load_products
UNION ALL SELECT 'dim_date_times', 'date_uuid', CAST(count(*) FILTER (WHERE date_uuid IS NULL) AS BIGINT) FROM load_date_times
