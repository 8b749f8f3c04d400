WITH m AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, coalesce(sum(line_sales), 0) AS sales
    FROM enriched_order_lines WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.month, CAST(round(a.sales, 2) AS DOUBLE) AS total_sales, CAST(round(b.sales, 2) AS DOUBLE) AS previous_sales,
    CAST(round(CASE WHEN b.sales <> 0 THEN (a.sales - b.sales) * 100 / b.sales END, 2) AS DOUBLE) AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
