SELECT store_code, address, opening_date, locality, count(*) OVER (PARTITION BY address, opening_date, locality) > 1 AS is_duplicate FROM load_store_details
