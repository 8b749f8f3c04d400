SELECT year, month, CAST(sales AS DOUBLE) AS total_sales FROM (
    SELECT d.year, d.month, sum(o.product_quantity * p.product_price) AS sales,
        row_number() OVER (PARTITION BY d.year ORDER BY sum(o.product_quantity * p.product_price) DESC NULLS LAST, TRY_CAST(d.month AS INTEGER) ASC NULLS LAST) AS rn
    FROM dim_orders o JOIN dim_date_times d ON o.date_uuid = d.date_uuid JOIN dim_products p ON o.product_code = p.product_code
    GROUP BY d.year, d.month
) WHERE rn = 1 ORDER BY total_sales DESC
