SELECT * FROM load_orders o
WHERE NOT EXISTS (SELECT 1 FROM load_date_times d WHERE d.date_uuid = o.date_uuid)
