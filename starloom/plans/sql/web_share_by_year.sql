SELECT year, CAST(round(web, 2) AS DOUBLE) AS web_sales, CAST(round(offline, 2) AS DOUBLE) AS offline_sales,
    CAST(round(CASE WHEN web + offline <> 0 THEN web * 100 / (web + offline) END, 2) AS DOUBLE) AS web_share_pct FROM (
    SELECT year, coalesce(sum(line_sales) FILTER (WHERE store_type = 'Web Portal'), 0) AS web,
        coalesce(sum(line_sales) FILTER (WHERE store_type IS DISTINCT FROM 'Web Portal'), 0) AS offline
    FROM enriched_order_lines GROUP BY year)
