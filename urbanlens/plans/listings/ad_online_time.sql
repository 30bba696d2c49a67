-- Kaplan-Meier estimate of the days that ads stay online.
WITH f AS (SELECT *, coalesce(status = 200 AND body_bytes > 0, false) AS good FROM page_fetches WHERE kind = 'detail'),
seen AS (SELECT url, min(attempted_at) AS first, max((attempted_at, fetch_id)) AS last FROM f WHERE good GROUP BY url),
gone AS (SELECT f.url, min(attempted_at) AS gone FROM f JOIN seen USING (url) WHERE status IN (404, 410) AND (attempted_at, fetch_id) > last GROUP BY f.url),
spells AS (
    SELECT CAST(floor((epoch_us(coalesce(gone, last[1])) - epoch_us(first)) / 86400000000) AS INTEGER) AS days, gone IS NOT NULL AS removed
    FROM seen LEFT JOIN gone USING (url)
),
steps AS (
    SELECT d.days, (SELECT count(*) FROM spells s WHERE s.days >= d.days) AS at_risk, count(*) AS removed
    FROM spells d WHERE removed GROUP BY d.days
)
SELECT days, at_risk, removed,
    (SELECT product(1 - s.removed / s.at_risk) FROM steps s WHERE s.days <= steps.days) AS online_share
FROM steps
