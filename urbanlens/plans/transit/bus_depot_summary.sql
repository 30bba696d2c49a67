-- Per-depot summary rounded to 2 places, halves to even.
SELECT
    filial,
    count(DISTINCT route_number) AS routes,
    round_even((avg(distance)) * 100, 0) / 100 AS distance_mean,
    round_even((min(distance)) * 100, 0) / 100 AS distance_min,
    round_even((max(distance)) * 100, 0) / 100 AS distance_max,
    round_even((avg(headway)) * 100, 0) / 100 AS interval_mean,
    round_even((min(headway)) * 100, 0) / 100 AS interval_min,
    round_even((max(headway)) * 100, 0) / 100 AS interval_max,
    round_even((avg(hours_weekday)) * 100, 0) / 100 AS workday_hours_avg,
    round_even((avg(hours_saturday)) * 100, 0) / 100 AS saturday_hours_avg,
    round_even((avg(hours_sunday)) * 100, 0) / 100 AS sunday_hours_avg
FROM clean_bus_routes GROUP BY filial ORDER BY filial
