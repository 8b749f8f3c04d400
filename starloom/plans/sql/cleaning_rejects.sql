SELECT table_name, reason, CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT 'dim_users' AS table_name, reject AS reason FROM users_marked
    UNION ALL SELECT 'dim_card_details', reject FROM cards_marked
    UNION ALL SELECT 'dim_store_details', reject FROM stores_marked
    UNION ALL SELECT 'dim_products', reject FROM products_marked
    UNION ALL SELECT 'dim_date_times', reject FROM dates_marked
) WHERE reason IS NOT NULL GROUP BY table_name, reason
