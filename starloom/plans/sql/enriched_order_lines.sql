SELECT date_uuid, user_uuid, card_number, store_code, product_code, product_quantity,
    year, month, day, "timestamp", store_type, country_code, product_price, line_sales
FROM enriched_order_lines
