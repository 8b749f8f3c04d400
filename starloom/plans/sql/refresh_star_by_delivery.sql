WITH delivered AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '[0-9]+'), '') AS BIGINT) AS delivery, date_uuid FROM load_date_times
), named AS (
    SELECT date_uuid, arg_min(coalesce(delivery, -1), coalesce(delivery, -1)) AS delivery FROM delivered GROUP BY date_uuid
), dated AS (
    SELECT NULLIF(delivery, -1) AS delivery, count(*) AS n FROM load_orders JOIN named USING (date_uuid) GROUP BY 1
), added AS (SELECT delivery, count(*) AS n FROM delivered GROUP BY delivery)
SELECT d.delivery, coalesce(a.n, 0) AS new_sale_times, coalesce(o.n, 0) AS newly_dated_lines
FROM (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(source_file, '[0-9]+'), '') AS BIGINT) AS delivery FROM sale_time_rows) d
LEFT JOIN added a ON a.delivery IS NOT DISTINCT FROM d.delivery LEFT JOIN dated o ON o.delivery IS NOT DISTINCT FROM d.delivery
