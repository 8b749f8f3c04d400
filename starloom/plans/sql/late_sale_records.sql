WITH recs AS (
    SELECT source_file, row_id, date_uuid, CAST(regexp_extract(source_file, '[0-9]+', 0) AS BIGINT) AS batch,
        CASE WHEN TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999 THEN try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE END AS sale_date
    FROM load_date_times),
valid AS (SELECT * FROM recs WHERE sale_date IS NOT NULL AND batch IS NOT NULL),
per_batch AS (SELECT batch, max(sale_date) AS m FROM valid GROUP BY batch),
prior AS (SELECT a.batch, (SELECT max(b.m) FROM per_batch b WHERE b.batch < a.batch) AS prior_max FROM per_batch a)
SELECT v.source_file, v.row_id, v.date_uuid, v.sale_date, CAST(p.prior_max - v.sale_date AS INTEGER) AS lateness_days
FROM valid v JOIN prior p ON v.batch = p.batch WHERE p.prior_max - v.sale_date > 90
