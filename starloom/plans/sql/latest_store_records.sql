SELECT * FROM latest_store_records
