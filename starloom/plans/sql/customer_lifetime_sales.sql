SELECT user_uuid, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(count(*) AS BIGINT) AS lines,
    min(CAST(year AS INTEGER)) AS first_year, max(CAST(year AS INTEGER)) AS last_year
FROM enriched_order_lines WHERE user_uuid IS NOT NULL GROUP BY user_uuid
