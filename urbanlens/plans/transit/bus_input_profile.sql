-- Position, name, type and non-null count of each typed register column.
SELECT 1 AS position, 'row_id' AS column_name, 'bigint' AS type_name, count(row_id) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 2 AS position, 'route_number' AS column_name, 'string' AS type_name, count(route_number) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 3 AS position, 'filial' AS column_name, 'string' AS type_name, count(filial) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 4 AS position, 'bus_model' AS column_name, 'string' AS type_name, count(bus_model) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 5 AS position, 'distance' AS column_name, 'double' AS type_name, count(distance) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 6 AS position, 'headway' AS column_name, 'double' AS type_name, count(headway) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 7 AS position, 'hours_weekday' AS column_name, 'double' AS type_name, count(hours_weekday) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 8 AS position, 'hours_saturday' AS column_name, 'double' AS type_name, count(hours_saturday) AS non_null, count(*) AS rows FROM clean_bus_routes
UNION ALL
SELECT 9 AS position, 'hours_sunday' AS column_name, 'double' AS type_name, count(hours_sunday) AS non_null, count(*) AS rows FROM clean_bus_routes
