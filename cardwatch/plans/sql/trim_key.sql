SELECT card_num, trim(card_num, ' ') AS card_key FROM bank_cards
