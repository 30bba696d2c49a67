-- Per failed fetch, the latest successful fetch of the same url before it.
WITH f AS (SELECT *, coalesce(status = 200 AND body_bytes > 0, false) AS good FROM page_fetches),
pairs AS (
    SELECT b.fetch_id, g.fetch_id AS good_fetch_id, g.page_id AS good_page_id, g.attempted_at AS good_at,
        row_number() OVER (PARTITION BY b.fetch_id ORDER BY g.attempted_at DESC, g.fetch_id DESC) AS n
    FROM f b JOIN f g ON g.url = b.url AND g.good AND (g.attempted_at, g.fetch_id) < (b.attempted_at, b.fetch_id)
    WHERE NOT b.good
)
SELECT b.fetch_id, b.url, b.attempted_at, p.good_fetch_id, p.good_page_id,
    CAST(floor((epoch_us(b.attempted_at) - epoch_us(p.good_at)) / 1000000) AS BIGINT) AS age_seconds
FROM f b LEFT JOIN pairs p ON p.fetch_id = b.fetch_id AND p.n = 1
WHERE NOT b.good AND b.url IS NOT NULL
