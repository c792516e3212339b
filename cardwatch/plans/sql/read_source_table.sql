SELECT * FROM bank_clients
