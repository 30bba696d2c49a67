-- Distinct routes per depot.
WITH c AS (SELECT filial, count(DISTINCT route_number) AS routes FROM clean_bus_routes GROUP BY filial)
SELECT CAST(row_number() OVER (ORDER BY routes DESC, filial) AS INTEGER) AS rank, filial, routes FROM c
