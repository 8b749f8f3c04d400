SELECT * FROM load_date_times
