-- Route numbers assigned to more than one depot, with the depots and row counts.
WITH d AS (SELECT route_number, filial, count(*) AS n FROM bus_routes GROUP BY route_number, filial)
SELECT route_number, count(*) AS depots, array_to_string(list_sort(list(filial)), ', ') AS filials, CAST(sum(n) AS BIGINT) AS rows
FROM d GROUP BY route_number HAVING count(*) > 1
