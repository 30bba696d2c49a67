-- Flats that no other flat of their district beats.
WITH f AS (
    SELECT row_id, district, price, area_m2, rooms FROM clean_listings
    WHERE is_ue AND district IS NOT NULL AND rooms IS NOT NULL AND area_m2 > 0
),
pairs AS (
    SELECT a.row_id, b.price <= a.price AND b.area_m2 >= a.area_m2 AND b.rooms >= a.rooms AS b_holds, a.price <= b.price AND a.area_m2 >= b.area_m2 AND a.rooms >= b.rooms AS a_holds
    FROM f a JOIN f b USING (district)
)
SELECT f.*, count(*) FILTER (a_holds AND NOT b_holds) AS beats
FROM f JOIN pairs USING (row_id)
GROUP BY ALL HAVING count(*) FILTER (b_holds AND NOT a_holds) = 0
