SELECT * FROM load_orders o
WHERE (o.date_uuid IS NULL OR EXISTS (SELECT 1 FROM load_date_times d WHERE d.date_uuid = o.date_uuid))
  AND (o.user_uuid IS NULL OR EXISTS (SELECT 1 FROM load_users u WHERE u.user_uuid = o.user_uuid))
