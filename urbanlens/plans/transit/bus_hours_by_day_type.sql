-- Box statistics of service hours per day type.
WITH v AS (SELECT 'Weekday' AS day_type, hours_weekday AS hours FROM clean_bus_routes WHERE hours_weekday IS NOT NULL UNION ALL SELECT 'Saturday', hours_saturday FROM clean_bus_routes WHERE hours_saturday IS NOT NULL UNION ALL SELECT 'Sunday', hours_sunday FROM clean_bus_routes WHERE hours_sunday IS NOT NULL),
q AS (
    SELECT day_type, count(*) AS n, quantile_cont(hours, 0.25) AS q1,
           quantile_cont(hours, 0.5) AS median, quantile_cont(hours, 0.75) AS q3
    FROM v GROUP BY day_type
),
w AS (
    SELECT q.day_type, q.n, q.q1, q.median, q.q3,
        least(coalesce(min(v.hours) FILTER (WHERE v.hours >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1), q.q1) AS whisker_lo,
        greatest(coalesce(max(v.hours) FILTER (WHERE v.hours <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3), q.q3) AS whisker_hi
    FROM q JOIN v ON v.day_type = q.day_type
    GROUP BY q.day_type, q.n, q.q1, q.median, q.q3
)
SELECT w.*,
    (SELECT count(*) FROM v WHERE v.day_type = w.day_type
        AND (v.hours < w.whisker_lo OR v.hours > w.whisker_hi)) AS n_outliers
FROM w
