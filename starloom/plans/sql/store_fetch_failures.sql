SELECT request_id, path, store_number, status, fetched_at,
    CASE WHEN status <> 200 THEN 'status' ELSE 'bad_body' END AS reason
FROM store_fetches
WHERE status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
