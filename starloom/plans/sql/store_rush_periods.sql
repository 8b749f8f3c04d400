WITH sales AS (
    SELECT *, try_strptime(year || '-' || month || '-' || day || ' ' || "timestamp", '%Y-%m-%d %H:%M:%S') AS moment
    FROM enriched_order_lines WHERE TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999
), marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY store_code ORDER BY moment) >= INTERVAL 60 MINUTES, true) AS starts
    FROM sales WHERE moment IS NOT NULL
), numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY store_code ORDER BY moment ROWS UNBOUNDED PRECEDING) AS period FROM marked
), settled AS (
    SELECT *, max(period) OVER (PARTITION BY store_code, moment) AS whole FROM numbered
)
SELECT store_code, min(moment) AS period_start, max(moment) AS period_end, count(*) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units,
    CAST(round(coalesce(sum(line_sales), 0), 2) AS DOUBLE) AS total_sales
FROM settled GROUP BY store_code, whole
