SELECT * FROM load_store_details
