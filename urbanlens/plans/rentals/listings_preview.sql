-- The first five cleaned listings in source order.
SELECT row_id, title, price, currency, rooms FROM clean_listings ORDER BY row_id LIMIT 5
