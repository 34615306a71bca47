SELECT station_id, category, now.raw_day, earlier.price_eur AS old_price, now.price_eur AS new_price,
       CASE WHEN now.mills > earlier.mills THEN 'up' ELSE 'down' END AS direction
FROM day_prices now
JOIN day_prices earlier USING (station_id, category)
WHERE earlier.raw_day + 1 = now.raw_day AND earlier.mills > 0
  AND 100 * abs(now.mills - earlier.mills) >= 3 * earlier.mills
