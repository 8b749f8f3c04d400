SELECT 'dim_users' AS table_name, user_uuid AS key_value, CAST(count(*) AS BIGINT) AS "rows" FROM load_users GROUP BY user_uuid HAVING count(*) > 1 OR user_uuid IS NULL
UNION ALL
SELECT 'dim_card_details' AS table_name, card_number AS key_value, CAST(count(*) AS BIGINT) AS "rows" FROM load_card_details GROUP BY card_number HAVING count(*) > 1 OR card_number IS NULL
UNION ALL
SELECT 'dim_store_details' AS table_name, store_code AS key_value, CAST(count(*) AS BIGINT) AS "rows" FROM load_store_details GROUP BY store_code HAVING count(*) > 1 OR store_code IS NULL
UNION ALL
SELECT 'dim_products' AS table_name, product_code AS key_value, CAST(count(*) AS BIGINT) AS "rows" FROM load_products GROUP BY product_code HAVING count(*) > 1 OR product_code IS NULL
UNION ALL
SELECT 'dim_date_times' AS table_name, date_uuid AS key_value, CAST(count(*) AS BIGINT) AS "rows" FROM load_date_times GROUP BY date_uuid HAVING count(*) > 1 OR date_uuid IS NULL
