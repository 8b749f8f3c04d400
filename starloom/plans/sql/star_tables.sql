-- Cleaned warehouse tables, written independently of the Spark jobs as DuckDB SQL over
-- the raw sources. Each report's SQL is appended to this WITH list.
users_raw AS (
    SELECT u.*,
        CASE WHEN country_code = '' OR regexp_matches(country_code, '[A-Z0-9]{10}') THEN NULL
             WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END AS cc1
    FROM user_records u
),
users_typed AS (
    SELECT "index",
        NULLIF(first_name, 'NULL') AS first_name,
        NULLIF(last_name, 'NULL') AS last_name,
        CASE WHEN date_of_birth = trim(date_of_birth) THEN coalesce(
            try_strptime(date_of_birth, '%Y-%m-%d'), try_strptime(date_of_birth, '%Y/%m/%d'),
            try_strptime(date_of_birth, '%Y %B %d'), try_strptime(date_of_birth, '%B %Y %d'),
            try_strptime(date_of_birth, '%Y-%m-%d %H:%M:%S'))::DATE END AS date_of_birth,
        NULLIF(company, 'NULL') AS company,
        NULLIF(email_address, 'NULL') AS email_address,
        NULLIF(address, 'NULL') AS address,
        NULLIF(country, 'NULL') AS country,
        NULLIF(cc1, 'NULL') AS country_code,
        NULLIF(phone_number, 'NULL') AS phone_raw,
        CASE WHEN join_date = trim(join_date) THEN coalesce(
            try_strptime(join_date, '%Y-%m-%d'), try_strptime(join_date, '%Y/%m/%d'),
            try_strptime(join_date, '%Y %B %d'), try_strptime(join_date, '%B %Y %d'),
            try_strptime(join_date, '%Y-%m-%d %H:%M:%S'))::DATE END AS join_date,
        NULLIF(user_uuid, 'NULL') AS user_uuid
    FROM users_raw
),
users_phone AS (
    SELECT *, NULLIF(regexp_replace(regexp_replace(phone_raw, '\+1|\+44|\+49|x\w+', '', 'g'), '[^0-9]', '', 'g'), '') AS digits
    FROM users_typed
),
users_marked AS (
    SELECT "index", first_name, last_name, date_of_birth, company, email_address, address, country,
        country_code,
        CASE WHEN country_code = 'US' THEN right(digits, 10)
             WHEN country_code = 'GB' AND NOT starts_with(digits, '0') THEN '0' || digits
             ELSE digits END AS phone_number,
        join_date, lower(user_uuid) AS user_uuid,
        CASE WHEN first_name IS NULL AND last_name IS NULL THEN 'no_name'
             WHEN user_uuid IS NULL OR length(user_uuid) <> 36 THEN 'bad_key' END AS reject
    FROM users_phone
),
load_users AS (
    SELECT * EXCLUDE (reject) FROM users_marked WHERE reject IS NULL
),
cards_nulled AS (
    SELECT
        CASE WHEN card_number IN ('', 'NULL') THEN NULL ELSE card_number END AS card_number,
        CASE WHEN expiry_date IN ('', 'NULL') THEN NULL ELSE expiry_date END AS expiry_date,
        CASE WHEN card_provider IN ('', 'NULL') OR regexp_matches(card_provider, '[A-Z0-9]{10}') THEN NULL
             ELSE card_provider END AS card_provider,
        CASE WHEN date_payment_confirmed IN ('', 'NULL') THEN NULL ELSE date_payment_confirmed END AS dpc,
        CASE WHEN source_doc IN ('', 'NULL') THEN NULL ELSE source_doc END AS source_doc,
        page_no
    FROM card_rows
),
cards_marked AS (
    SELECT NULLIF(regexp_replace(card_number, '[^0-9]', '', 'g'), '') AS card_number,
        expiry_date, card_provider,
        CASE WHEN dpc = trim(dpc) THEN coalesce(
            try_strptime(dpc, '%Y-%m-%d'), try_strptime(dpc, '%Y/%m/%d'),
            try_strptime(dpc, '%Y %B %d'), try_strptime(dpc, '%B %Y %d'),
            try_strptime(dpc, '%Y-%m-%d %H:%M:%S'))::DATE END AS date_payment_confirmed,
        source_doc, page_no,
        CASE WHEN card_provider IS NULL THEN 'no_provider' END AS reject
    FROM cards_nulled
),
load_card_details AS (
    SELECT * EXCLUDE (reject) FROM cards_marked WHERE reject IS NULL
),
store_count AS (
    SELECT number_stores FROM (
        SELECT TRY_CAST(json_extract(body, '$.number_stores') AS INTEGER) AS number_stores, fetched_at, request_id
        FROM store_fetches
        WHERE path = '/number_stores' AND status = 200 AND json_valid(body)
    ) WHERE number_stores IS NOT NULL
    ORDER BY fetched_at DESC, request_id DESC LIMIT 1
),
store_usable AS (
    SELECT * FROM store_fetches
    WHERE starts_with(path, '/store_details/') AND store_number IS NOT NULL AND status = 200
      AND json_valid(body) AND json_type(body) = 'OBJECT'
),
store_latest AS (
    SELECT store_number, request_id, fetched_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM store_usable
    ) WHERE rn = 1
),
latest_store_records AS (
    SELECT store_number, request_id, fetched_at,
        TRY_CAST(json_extract(body, '$.index') AS BIGINT) AS "index",
        json_extract_string(body, '$.address') AS address,
        json_extract_string(body, '$.longitude') AS longitude,
        json_extract_string(body, '$.lat') AS lat,
        json_extract_string(body, '$.store_code') AS store_code,
        json_extract_string(body, '$.staff_numbers') AS staff_numbers,
        json_extract_string(body, '$.opening_date') AS opening_date,
        json_extract_string(body, '$.store_type') AS store_type,
        json_extract_string(body, '$.latitude') AS latitude,
        json_extract_string(body, '$.country_code') AS country_code,
        json_extract_string(body, '$.continent') AS continent,
        json_extract_string(body, '$.locality') AS locality
    FROM store_latest
),
store_promised AS (
    SELECT r.* FROM latest_store_records r, store_count c
    WHERE r.store_number >= 0 AND r.store_number < c.number_stores
),
store_step1 AS (
    SELECT "index",
        CASE WHEN regexp_matches(address, '<NA>|N/A|NULL') OR regexp_full_match(address, '\s*') THEN NULL ELSE replace(address, chr(10), ',') END AS address,
        CASE WHEN regexp_matches(longitude, '<NA>|N/A|NULL') OR regexp_full_match(longitude, '\s*') THEN NULL ELSE longitude END AS longitude,
        CASE WHEN regexp_matches(store_code, '<NA>|N/A|NULL') OR regexp_full_match(store_code, '\s*') THEN NULL ELSE store_code END AS store_code,
        CASE WHEN regexp_matches(staff_numbers, '<NA>|N/A|NULL') OR regexp_full_match(staff_numbers, '\s*') THEN NULL ELSE staff_numbers END AS staff_numbers,
        CASE WHEN regexp_matches(opening_date, '<NA>|N/A|NULL') OR regexp_full_match(opening_date, '\s*') THEN NULL ELSE opening_date END AS opening_date,
        CASE WHEN regexp_matches(store_type, '<NA>|N/A|NULL') OR regexp_full_match(store_type, '\s*') THEN NULL ELSE store_type END AS store_type,
        CASE WHEN regexp_matches(latitude, '<NA>|N/A|NULL') OR regexp_full_match(latitude, '\s*') THEN NULL ELSE latitude END AS latitude,
        CASE WHEN regexp_matches(country_code, '<NA>|N/A|NULL') OR regexp_full_match(country_code, '\s*') THEN NULL ELSE country_code END AS country_code,
        CASE WHEN regexp_matches(continent, '<NA>|N/A|NULL') OR regexp_full_match(continent, '\s*') THEN NULL ELSE continent END AS continent,
        CASE WHEN regexp_matches(locality, '<NA>|N/A|NULL') OR regexp_full_match(locality, '\s*') THEN NULL ELSE locality END AS locality
    FROM store_promised
),
store_step2 AS (
    SELECT "index",
        CASE WHEN regexp_matches(address, '[A-Z0-9]{10}') THEN NULL ELSE address END AS address,
        CASE WHEN regexp_matches(longitude, '[A-Z0-9]{10}') THEN NULL ELSE longitude END AS longitude,
        CASE WHEN regexp_matches(store_code, '[A-Z0-9]{10}') THEN NULL ELSE store_code END AS store_code,
        CASE WHEN regexp_matches(staff_numbers, '[A-Z0-9]{10}') THEN NULL ELSE staff_numbers END AS staff_numbers,
        CASE WHEN regexp_matches(opening_date, '[A-Z0-9]{10}') THEN NULL ELSE opening_date END AS opening_date,
        CASE WHEN regexp_matches(store_type, '[A-Z0-9]{10}') THEN NULL ELSE store_type END AS store_type,
        CASE WHEN regexp_matches(latitude, '[A-Z0-9]{10}') THEN NULL ELSE latitude END AS latitude,
        CASE WHEN regexp_matches(country_code, '[A-Z0-9]{10}') THEN NULL ELSE country_code END AS country_code,
        CASE WHEN regexp_matches(continent, '[A-Z0-9]{10}') THEN NULL ELSE continent END AS continent,
        CASE WHEN regexp_matches(locality, '[A-Z0-9]{10}') THEN NULL ELSE locality END AS locality
    FROM store_step1
),
stores_marked AS (
    SELECT "index",
        regexp_extract(address, '(?s)^(.*),', 1) AS address,
        TRY_CAST(longitude AS DOUBLE) AS longitude,
        store_code,
        TRY_CAST(NULLIF(regexp_replace(staff_numbers, '[^0-9]', '', 'g'), '') AS SMALLINT) AS staff_numbers,
        CASE WHEN opening_date = trim(opening_date) THEN coalesce(
            try_strptime(opening_date, '%Y-%m-%d'), try_strptime(opening_date, '%Y/%m/%d'),
            try_strptime(opening_date, '%Y %B %d'), try_strptime(opening_date, '%B %Y %d'),
            try_strptime(opening_date, '%Y-%m-%d %H:%M:%S'))::DATE END AS opening_date,
        store_type,
        TRY_CAST(latitude AS DOUBLE) AS latitude,
        country_code,
        CASE WHEN starts_with(continent, 'ee') THEN substr(continent, 3) ELSE continent END AS continent,
        coalesce(locality, 'N/A') AS locality,
        CASE WHEN address IS NULL AND store_code IS NULL AND locality IS NULL THEN 'no_identity' END AS reject
    FROM store_step2
),
load_store_details AS (
    SELECT * EXCLUDE (reject) FROM stores_marked WHERE reject IS NULL
),
products_parsed AS (
    SELECT p.*,
        CASE WHEN regexp_matches(weight, '[A-Z0-9]{10}') THEN NULL ELSE weight END AS w,
        CASE WHEN regexp_matches(replace(product_price, '£', ''), '[A-Z0-9]{10}') THEN NULL
             ELSE replace(product_price, '£', '') END AS price_text
    FROM product_rows p
),
products_weighed AS (
    SELECT *,
        CASE WHEN regexp_full_match(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*') THEN
            CASE regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 3)
                WHEN 'g' THEN (coalesce(TRY_CAST(NULLIF(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 1), '') AS DOUBLE), 1.0)
                               * CAST(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 2) AS DOUBLE)) / 1000
                WHEN 'ml' THEN (coalesce(TRY_CAST(NULLIF(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 1), '') AS DOUBLE), 1.0)
                               * CAST(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 2) AS DOUBLE)) / 1000
                WHEN 'oz' THEN (coalesce(TRY_CAST(NULLIF(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 1), '') AS DOUBLE), 1.0)
                               * CAST(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 2) AS DOUBLE)) * 0.0283495
                ELSE (coalesce(TRY_CAST(NULLIF(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 1), '') AS DOUBLE), 1.0)
                               * CAST(regexp_extract(w, ' *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*', 2) AS DOUBLE))
            END
        END AS weight_kg
    FROM products_parsed
),
product_weights AS (
    SELECT row_index, weight, weight_kg,
        CASE WHEN weight_kg IS NULL OR isnan(weight_kg) THEN NULL
             WHEN weight_kg >= 140 THEN 'Truck_Required'
             WHEN weight_kg >= 40 THEN 'Heavy'
             WHEN weight_kg >= 2 THEN 'Mid_sized'
             ELSE 'Light' END AS weight_class
    FROM products_weighed
),
products_marked AS (
    SELECT p.row_index, p.product_name,
        CASE WHEN regexp_full_match(p.price_text, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p.price_text AS DECIMAL(12,2)) END AS product_price,
        p.weight_kg AS weight,
        CASE WHEN regexp_matches(p.category, '[A-Z0-9]{10}') THEN NULL ELSE p.category END AS category,
        p."EAN",
        CASE WHEN p.date_added = trim(p.date_added) THEN coalesce(
            try_strptime(p.date_added, '%Y-%m-%d'), try_strptime(p.date_added, '%Y/%m/%d'),
            try_strptime(p.date_added, '%Y %B %d'), try_strptime(p.date_added, '%B %Y %d'),
            try_strptime(p.date_added, '%Y-%m-%d %H:%M:%S'))::DATE END AS date_added,
        lower(p.uuid) AS uuid,
        (p.removed IS DISTINCT FROM 'Removed') AS still_available,
        p.product_code,
        w.weight_class,
        CASE WHEN p.product_name IS NULL AND p.category IS NULL AND p.product_code IS NULL THEN 'no_identity'
             WHEN p.uuid IS NULL OR length(p.uuid) <> 36 THEN 'bad_key'
             WHEN p.product_name IN ('QX7RT2MZ9K', 'HB4WN8PL3D') THEN 'deleted_name' END AS reject
    FROM products_weighed p JOIN product_weights w USING (row_index)
),
load_products AS (
    SELECT * EXCLUDE (reject) FROM products_marked WHERE reject IS NULL
),
dates_marked AS (
    SELECT NULLIF(source_file, 'NULL') AS source_file,
        NULLIF(row_id, 'NULL') AS row_id,
        strftime(try_strptime(CASE WHEN "timestamp" = trim("timestamp") THEN "timestamp" END, '%H:%M:%S'), '%H:%M:%S') AS "timestamp",
        CASE WHEN regexp_full_match(month, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN NULLIF(TRY_CAST(round_even(TRY_CAST(month AS DOUBLE), 0) AS BIGINT), 0)::VARCHAR END AS month,
        CASE WHEN regexp_full_match(year, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN NULLIF(TRY_CAST(round_even(TRY_CAST(year AS DOUBLE), 0) AS BIGINT), 0)::VARCHAR END AS year,
        CASE WHEN regexp_full_match(day, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN NULLIF(TRY_CAST(round_even(TRY_CAST(day AS DOUBLE), 0) AS BIGINT), 0)::VARCHAR END AS day,
        NULLIF(CASE WHEN regexp_matches(time_period, '[A-Z0-9]{10}') THEN NULL ELSE time_period END, 'NULL') AS time_period,
        lower(NULLIF(date_uuid, 'NULL')) AS date_uuid,
        CASE WHEN NULLIF(date_uuid, 'NULL') IS NULL OR length(date_uuid) <> 36 THEN 'bad_key' END AS reject
    FROM sale_time_rows
),
load_date_times AS (
    SELECT * EXCLUDE (reject) FROM dates_marked WHERE reject IS NULL
),
load_orders AS (
    SELECT
        CASE WHEN regexp_full_match(date_uuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(date_uuid) ELSE date_uuid END AS date_uuid,
        CASE WHEN regexp_full_match(user_uuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(user_uuid) ELSE user_uuid END AS user_uuid,
        NULLIF(regexp_replace(CAST(card_number AS VARCHAR), '[^0-9]', '', 'g'), '') AS card_number,
        store_code, product_code,
        TRY_CAST(product_quantity AS SMALLINT) AS product_quantity
    FROM order_rows
),
dim_users AS (SELECT * FROM load_users WHERE user_uuid IS NOT NULL),
dim_date_times AS (SELECT * FROM load_date_times WHERE date_uuid IS NOT NULL),
dim_products AS (SELECT * FROM load_products),
dim_store_details AS (SELECT * FROM load_store_details),
dim_card_details AS (SELECT * FROM load_card_details),
dim_orders AS (
    SELECT
        CASE WHEN o.date_uuid IN (SELECT date_uuid FROM dim_date_times) THEN o.date_uuid END AS date_uuid,
        CASE WHEN o.user_uuid IN (SELECT user_uuid FROM dim_users) THEN o.user_uuid END AS user_uuid,
        o.card_number, o.store_code, o.product_code, o.product_quantity
    FROM load_orders o
),
enriched_order_lines AS (
    SELECT o.date_uuid, o.user_uuid, o.card_number, o.store_code, o.product_code, o.product_quantity,
        d.year, d.month, d.day, d."timestamp", s.store_type, s.country_code, p.product_price,
        CAST(o.product_quantity * p.product_price AS DECIMAL(18,2)) AS line_sales,
        d.time_period, p.category, p.weight_class, s.staff_numbers
    FROM dim_orders o
    JOIN dim_date_times d ON o.date_uuid = d.date_uuid
    JOIN dim_products p ON o.product_code = p.product_code
    JOIN dim_store_details s ON o.store_code = s.store_code
)
