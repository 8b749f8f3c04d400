SELECT c.card_provider, CAST(round(sum(e.line_sales), 2) AS DOUBLE) AS total_sales, CAST(count(*) AS BIGINT) AS lines
FROM enriched_order_lines e JOIN load_card_details c ON e.card_number = c.card_number GROUP BY c.card_provider
