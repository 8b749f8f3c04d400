SELECT CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS store_types,
    CAST(sum(o.product_quantity) AS BIGINT) AS product_quantity_count, CAST(count(*) AS BIGINT) AS number_of_sales
FROM dim_orders o JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY 1
