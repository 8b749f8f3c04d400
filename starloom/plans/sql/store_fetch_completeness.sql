SELECT n.store_number,
    CAST(count(f.request_id) AS BIGINT) AS attempts,
    arg_max(f.status, f.fetched_at::VARCHAR || lpad(f.request_id::VARCHAR, 20, '0')) AS last_status
FROM (SELECT CAST(range AS INTEGER) AS store_number FROM store_count, range(store_count.number_stores)) n
LEFT JOIN store_fetches f ON f.store_number = n.store_number AND starts_with(f.path, '/store_details/')
WHERE n.store_number NOT IN (SELECT store_number FROM store_usable)
GROUP BY n.store_number
