SELECT DISTINCT card_num FROM bank_cards WHERE card_num IS NOT NULL
