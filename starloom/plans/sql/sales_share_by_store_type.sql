WITH t AS (
    SELECT s.store_type, sum(o.product_quantity * p.product_price) AS sales
    FROM dim_orders o JOIN dim_store_details s ON o.store_code = s.store_code JOIN dim_products p ON o.product_code = p.product_code
    GROUP BY s.store_type)
SELECT store_type, CAST(round(sales, 2) AS DOUBLE) AS total_sales, CAST(round(sales * 100 / (SELECT sum(sales) FROM t), 2) AS DOUBLE) AS "percent_total(%)" FROM t ORDER BY total_sales DESC
