SELECT 'date_uuid' AS fact_column, o.date_uuid AS key_value, CAST(count(*) AS BIGINT) AS fact_rows, 'error' AS severity FROM load_orders o WHERE o.date_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_date_times x WHERE x.date_uuid = o.date_uuid) GROUP BY o.date_uuid
UNION ALL
SELECT 'user_uuid' AS fact_column, o.user_uuid AS key_value, CAST(count(*) AS BIGINT) AS fact_rows, 'error' AS severity FROM load_orders o WHERE o.user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_users x WHERE x.user_uuid = o.user_uuid) GROUP BY o.user_uuid
UNION ALL
SELECT 'card_number' AS fact_column, o.card_number AS key_value, CAST(count(*) AS BIGINT) AS fact_rows, 'error' AS severity FROM load_orders o WHERE o.card_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_card_details x WHERE x.card_number = o.card_number) GROUP BY o.card_number
UNION ALL
SELECT 'store_code' AS fact_column, o.store_code AS key_value, CAST(count(*) AS BIGINT) AS fact_rows, 'warning' AS severity FROM load_orders o WHERE o.store_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_store_details x WHERE x.store_code = o.store_code) GROUP BY o.store_code
UNION ALL
SELECT 'product_code' AS fact_column, o.product_code AS key_value, CAST(count(*) AS BIGINT) AS fact_rows, 'warning' AS severity FROM load_orders o WHERE o.product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_products x WHERE x.product_code = o.product_code) GROUP BY o.product_code
