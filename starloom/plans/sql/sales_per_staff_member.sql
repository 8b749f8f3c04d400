SELECT store_code, staff_numbers, CAST(round(sum(line_sales), 2) AS DOUBLE) AS total_sales, CAST(round(sum(line_sales) / staff_numbers, 2) AS DOUBLE) AS sales_per_staff
FROM enriched_order_lines WHERE staff_numbers IS NOT NULL AND staff_numbers <> 0 GROUP BY store_code, staff_numbers
