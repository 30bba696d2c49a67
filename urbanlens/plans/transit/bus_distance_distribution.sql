-- Route distances as 20 bins with an overlaid density curve.
WITH v AS (SELECT distance AS x FROM clean_bus_routes WHERE distance IS NOT NULL),
st AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n, stddev_samp(x) AS sd FROM v),
s AS (
    SELECT
        CASE WHEN mn = mx THEN mn - 0.5 ELSE coalesce(mn, 0.0) END AS lo,
        CASE WHEN mn = mx THEN mx + 0.5 ELSE coalesce(mx, 1.0) END AS hi,
        mn, mx, n, sd
    FROM st
),
s2 AS (SELECT *, (hi - lo) / 20 AS step FROM s),
b0 AS (SELECT x, least(CAST(floor((x - lo) / (hi - lo) * 20) AS BIGINT), 19) AS b, lo, hi, step FROM v, s2),
b1 AS (SELECT x, CASE WHEN x < b * step + lo THEN b - 1 ELSE b END AS b, lo, hi, step FROM b0),
b2 AS (
    SELECT CASE WHEN b <> 19 AND x >= (CASE WHEN b + 1 >= 20 THEN hi ELSE (b + 1) * step + lo END)
                THEN b + 1 ELSE b END AS b
    FROM b1
),
counts AS (SELECT b, count(*) AS c FROM b2 GROUP BY b),
bins AS (
    SELECT 'bin' AS kind, CAST(g.range AS INTEGER) AS idx, g.range * s2.step + s2.lo AS x,
        CASE WHEN g.range + 1 >= 20 THEN s2.hi ELSE (g.range + 1) * s2.step + s2.lo END AS x_hi,
        CAST(coalesce(counts.c, 0) AS DOUBLE) AS value
    FROM range(20) g CROSS JOIN s2 LEFT JOIN counts ON counts.b = g.range
),
k AS (SELECT *, sd * pow(n, -0.2) AS h FROM s2 WHERE sd IS NOT NULL AND sd > 0),
grid AS (
    SELECT p.range AS idx, CASE WHEN p.range = 199 THEN k.mx ELSE p.range * ((k.mx - k.mn) / 199.0) + k.mn END AS gx
    FROM range(200) p CROSS JOIN k
),
curve AS (
    SELECT 'curve' AS kind, CAST(grid.idx AS INTEGER) AS idx, grid.gx AS x, CAST(NULL AS DOUBLE) AS x_hi,
        sum(exp(-((grid.gx - v.x) / k.h) * ((grid.gx - v.x) / k.h) / 2)) / (k.n * k.h * sqrt(2 * pi())) * k.n * k.step AS value
    FROM grid CROSS JOIN k JOIN v ON true
    GROUP BY grid.idx, grid.gx, k.n, k.h, k.step
)
SELECT * FROM bins
UNION ALL
SELECT * FROM curve
