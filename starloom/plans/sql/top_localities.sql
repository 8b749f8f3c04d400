SELECT locality, CAST(count(store_code) AS BIGINT) AS total_no_stores FROM dim_store_details GROUP BY locality HAVING count(store_code) >= 10 ORDER BY total_no_stores DESC
