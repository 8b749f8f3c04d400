SELECT country_code, CAST(sum(staff_numbers) AS BIGINT) AS staff_headcount FROM dim_store_details GROUP BY country_code
