-- Mean weekday hours per depot, lowest first.
WITH c AS (SELECT filial, avg(hours_weekday) AS mean_hours_weekday FROM clean_bus_routes GROUP BY filial)
SELECT CAST(row_number() OVER (ORDER BY mean_hours_weekday ASC NULLS LAST, filial) AS INTEGER) AS rank, filial, mean_hours_weekday FROM c
