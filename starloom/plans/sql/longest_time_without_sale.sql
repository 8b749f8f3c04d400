WITH moments AS (
    SELECT DISTINCT try_strptime(year || '-' || month || '-' || day || ' ' || "timestamp", '%Y-%m-%d %H:%M:%S') AS moment FROM dim_date_times
    WHERE TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999
), gaps AS (
    SELECT moment AS gap_start, lead(moment) OVER (ORDER BY moment) AS gap_end FROM moments WHERE moment IS NOT NULL
)
SELECT CAST(year(gap_start) AS INTEGER) AS year, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM gaps WHERE gap_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year(gap_start) ORDER BY gap_seconds DESC, gap_start) = 1
