SELECT time_period, CASE WHEN store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS store_types, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(count(*) AS BIGINT) AS lines FROM enriched_order_lines GROUP BY 1, 2
