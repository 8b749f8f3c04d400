SELECT u.country_code, CAST(round(sum(e.line_sales), 2) AS DOUBLE) AS total_sales, CAST(count(*) AS BIGINT) AS lines
FROM enriched_order_lines e JOIN load_users u ON e.user_uuid = u.user_uuid GROUP BY u.country_code
