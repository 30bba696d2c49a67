-- Mean distance and headway (2 places, halves to even) and the modal bus model.
SELECT
    round_even((SELECT avg(distance) FROM clean_bus_routes) * 100, 0) / 100 AS mean_distance_km,
    round_even((SELECT avg(headway) FROM clean_bus_routes) * 100, 0) / 100 AS mean_headway_min,
    (SELECT bus_model FROM clean_bus_routes WHERE bus_model IS NOT NULL GROUP BY bus_model
     ORDER BY count(*) DESC, bus_model LIMIT 1) AS modal_bus_model
