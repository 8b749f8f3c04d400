SELECT CAST(year(join_date) AS INTEGER) AS join_year, country_code, CAST(count(DISTINCT user_uuid) AS BIGINT) AS customers
FROM load_users GROUP BY 1, 2
