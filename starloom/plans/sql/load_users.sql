SELECT * FROM load_users
