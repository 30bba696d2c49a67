-- Box statistics of headway per depot.
WITH v AS (SELECT filial, headway FROM clean_bus_routes WHERE headway IS NOT NULL),
q AS (
    SELECT filial, count(*) AS n, quantile_cont(headway, 0.25) AS q1,
           quantile_cont(headway, 0.5) AS median, quantile_cont(headway, 0.75) AS q3
    FROM v GROUP BY filial
),
w AS (
    SELECT q.filial, q.n, q.q1, q.median, q.q3,
        least(coalesce(min(v.headway) FILTER (WHERE v.headway >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1), q.q1) AS whisker_lo,
        greatest(coalesce(max(v.headway) FILTER (WHERE v.headway <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3), q.q3) AS whisker_hi
    FROM q JOIN v ON v.filial = q.filial
    GROUP BY q.filial, q.n, q.q1, q.median, q.q3
)
SELECT w.*,
    (SELECT count(*) FROM v WHERE v.filial = w.filial
        AND (v.headway < w.whisker_lo OR v.headway > w.whisker_hi)) AS n_outliers
FROM w
