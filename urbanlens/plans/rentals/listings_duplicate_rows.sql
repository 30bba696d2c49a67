-- Per district, stored listing rows that repeat another row in every field but row_id.
WITH c AS (
    SELECT district, count(*) AS n
    FROM listing_rows
    GROUP BY title, price, currency, rooms, area_m2, district, subdistrict, floor,
             total_floors, furnished, property_type, posted_date, url
)
SELECT district,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE n > 1) AS groups
FROM c GROUP BY district
