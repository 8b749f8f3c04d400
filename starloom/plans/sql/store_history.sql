WITH records AS (
    SELECT store_number, fetched_at, request_id, TRY_CAST(json_extract(body, '$.index') AS BIGINT) AS "index",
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
    FROM store_usable
), changes AS (
    SELECT *, row("index", address, longitude, lat, store_code, staff_numbers, opening_date, store_type, latitude, country_code, continent, locality) IS DISTINCT FROM lag(row("index", address, longitude, lat, store_code, staff_numbers, opening_date, store_type, latitude, country_code, continent, locality)) OVER (PARTITION BY store_number ORDER BY fetched_at, request_id) AS changed
    FROM records
)
SELECT store_number, CAST(row_number() OVER history AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to,
    "index", address, longitude, lat, store_code, staff_numbers, opening_date, store_type, latitude, country_code, continent, locality
FROM changes WHERE changed WINDOW history AS (PARTITION BY store_number ORDER BY fetched_at, request_id)
