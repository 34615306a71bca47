SELECT province, municipality, category,
       row_number() OVER (
           PARTITION BY province, municipality, category ORDER BY price_eur, product_id
       )::INT AS place,
       product_id, brand, address, price_eur
FROM newest_prices
WHERE price_eur > 0
QUALIFY place <= 3
