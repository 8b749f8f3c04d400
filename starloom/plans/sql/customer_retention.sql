WITH sales AS (
    SELECT user_uuid, CAST(year AS INTEGER) AS year, line_sales, min(CAST(year AS INTEGER)) OVER (PARTITION BY user_uuid) AS cohort_year
    FROM enriched_order_lines WHERE user_uuid IS NOT NULL AND TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999
), cohorts AS (SELECT cohort_year, count(DISTINCT user_uuid) AS everyone FROM sales GROUP BY cohort_year)
SELECT cohort_year, year - cohort_year AS years_since, count(DISTINCT user_uuid) AS customers,
    CAST(round(CAST(100 * count(DISTINCT user_uuid) AS DECIMAL(18, 6)) / any_value(everyone), 2) AS DOUBLE) AS retention_pct,
    CAST(round(coalesce(sum(line_sales), 0), 2) AS DOUBLE) AS total_sales
FROM sales JOIN cohorts USING (cohort_year) GROUP BY cohort_year, years_since
