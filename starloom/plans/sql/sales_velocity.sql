WITH gaps_src AS (
    SELECT DISTINCT year, month, day, "timestamp" FROM dim_date_times
), gaps_each AS (
    SELECT year, month, day,
        lead(secs) OVER (PARTITION BY year, month, day ORDER BY secs) - secs AS gap
    FROM (SELECT *, CAST(substr("timestamp", 1, 2) AS INTEGER) * 3600 + CAST(substr("timestamp", 4, 2) AS INTEGER) * 60
                 + CAST(substr("timestamp", 7, 2) AS INTEGER) AS secs FROM gaps_src WHERE "timestamp" IS NOT NULL)
), groups AS (SELECT DISTINCT year, month FROM dim_date_times), per_year AS (
    SELECT g.year, sum(e.gap) AS total, count(e.gap) AS n
    FROM (SELECT DISTINCT year FROM dim_date_times) g LEFT JOIN gaps_each e ON g.year IS NOT DISTINCT FROM e.year
    GROUP BY g.year
), mean AS (
    SELECT year, CASE WHEN n > 0 THEN CAST((CAST(total AS HUGEINT) * 2000000 + n) // (2 * n) AS BIGINT) END AS us FROM per_year
)
SELECT year, ' "hours": ' || (us // 3600000000) || ' "minutes": ' || ((us // 60000000) % 60)
    || ' "seconds": ' || ((us // 1000000) % 60) || ' "milliseconds": ' || ((us // 1000) % 1000) AS time_between_sales
FROM mean
