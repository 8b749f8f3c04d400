SELECT * FROM load_card_details
