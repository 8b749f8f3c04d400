WITH gaps_src AS (
    SELECT DISTINCT year, month, day, "timestamp" FROM dim_date_times
), gaps_each AS (
    SELECT year, month, day,
        lead(secs) OVER (PARTITION BY year, month, day ORDER BY secs) - secs AS gap
    FROM (SELECT *, CAST(substr("timestamp", 1, 2) AS INTEGER) * 3600 + CAST(substr("timestamp", 4, 2) AS INTEGER) * 60
                 + CAST(substr("timestamp", 7, 2) AS INTEGER) AS secs FROM gaps_src WHERE "timestamp" IS NOT NULL)
), groups AS (SELECT DISTINCT year, month FROM dim_date_times)
SELECT g.year, g.month, CAST(count(e.gap) AS BIGINT) AS gaps,
    CASE WHEN count(e.gap) > 0 THEN CAST(sum(e.gap) AS DOUBLE) / count(e.gap) END AS mean_gap_seconds
FROM groups g LEFT JOIN gaps_each e ON g.year IS NOT DISTINCT FROM e.year AND g.month IS NOT DISTINCT FROM e.month
GROUP BY g.year, g.month
