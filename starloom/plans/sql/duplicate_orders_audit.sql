SELECT date_uuid, user_uuid, card_number, product_code, count(*) OVER (PARTITION BY date_uuid, user_uuid, card_number, product_code) > 1 AS is_duplicate FROM load_orders
