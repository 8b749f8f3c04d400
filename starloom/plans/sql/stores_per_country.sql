SELECT country_code, CAST(count(store_code) AS BIGINT) AS total_no_stores FROM dim_store_details GROUP BY country_code
