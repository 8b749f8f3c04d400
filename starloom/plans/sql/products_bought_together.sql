WITH bought AS (
    SELECT DISTINCT user_uuid, product_code FROM dim_orders WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL
), buyers AS (SELECT product_code, count(*) AS n FROM bought GROUP BY product_code), pairs AS (
    SELECT a.product_code, b.product_code AS companion_code, count(*) AS common_customers
    FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY common_customers DESC, companion_code) AS companion_rank FROM pairs
)
SELECT product_code, CAST(companion_rank AS INTEGER) AS companion_rank, companion_code, common_customers,
    CAST(common_customers * (SELECT count(DISTINCT user_uuid) FROM bought) AS DOUBLE) / (p.n * c.n) AS lift
FROM ranked JOIN buyers p USING (product_code) JOIN buyers c ON c.product_code = companion_code WHERE companion_rank <= 10
