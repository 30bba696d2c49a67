-- Pages with one or two failures after their last success, whose last answer was not "removed".
WITH f AS (SELECT *, coalesce(status = 200 AND body_bytes > 0, false) AS good, (attempted_at, fetch_id) AS moment FROM page_fetches WHERE url IS NOT NULL),
g AS (SELECT url, max(moment) FILTER (good) AS last_good FROM f GROUP BY url),
s AS (
    SELECT f.url, count(*) AS failures, max(attempted_at) AS last_attempt_at, arg_max(coalesce(status, 0), moment) AS last_status
    FROM f JOIN g USING (url) WHERE last_good IS NULL OR moment > last_good GROUP BY f.url
)
SELECT url, failures, last_attempt_at, last_attempt_at + failures * INTERVAL 1 HOUR AS next_try_at
FROM s WHERE failures <= 2 AND last_status NOT IN (404, 410)
