SELECT * FROM chain
