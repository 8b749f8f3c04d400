SELECT * FROM load_orders o
WHERE NOT EXISTS (SELECT 1 FROM load_users u WHERE u.user_uuid = o.user_uuid)
