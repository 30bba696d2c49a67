-- The ten locations with the most vacancies.
WITH c AS (SELECT location, count(*) AS count FROM clean_vacancies WHERE location IS NOT NULL GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY count DESC, location) AS INTEGER) AS rank, location, count
FROM c ORDER BY rank LIMIT 10
