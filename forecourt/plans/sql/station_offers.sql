SELECT * FROM offers
