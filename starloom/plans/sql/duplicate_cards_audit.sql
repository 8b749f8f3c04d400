SELECT card_number, expiry_date, card_provider, source_doc, page_no, count(*) OVER (PARTITION BY card_number, expiry_date, card_provider) > 1 AS is_duplicate FROM load_card_details
