-- Mean and median price per square metre for the first five rooms values by the first five districts.
WITH b AS (
    SELECT rooms, district, price_per_m2 FROM clean_listings
    WHERE is_ue AND area_m2 IS NOT NULL AND rooms IS NOT NULL AND district IS NOT NULL
),
r AS (SELECT DISTINCT rooms FROM b ORDER BY rooms LIMIT 5),
d AS (SELECT DISTINCT district FROM b ORDER BY district LIMIT 5)
SELECT r.rooms, d.district,
    (SELECT avg(price_per_m2) FROM b WHERE b.rooms = r.rooms AND b.district = d.district) AS mean_price_per_m2,
    (SELECT quantile_cont(price_per_m2, 0.5) FROM b WHERE b.rooms = r.rooms AND b.district = d.district) AS median_price_per_m2,
    (SELECT count(*) FROM b WHERE b.rooms = r.rooms AND b.district = d.district) AS count
FROM r, d
