-- UE listings per posting month (day, month name and year), other kinds of date as labelled rows.
WITH s AS (
    SELECT price, regexp_replace(posted_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM clean_listings
    WHERE is_ue
),
p AS (
    SELECT
        price,
        t,
        CASE WHEN regexp_full_match(t, '[0-9]{1,2} +[^ ]+ +[0-9]{4}') THEN
            list_position(
                ['января', 'февраля', 'марта', 'апреля', 'мая', 'июня',
                 'июля', 'августа', 'сентября', 'октября', 'ноября', 'декабря'],
                lower(regexp_extract(t, '^([0-9]{1,2}) +([^ ]+) +([0-9]{4})$', 2)))
        END AS month
    FROM s
),
d AS (
    SELECT
        price,
        t,
        CAST(date_trunc('month', try_strptime(
            regexp_extract(t, '^([0-9]{1,2}) +([^ ]+) +([0-9]{4})$', 3) || '-'
            || lpad(CAST(month AS VARCHAR), 2, '0') || '-'
            || lpad(regexp_extract(t, '^([0-9]{1,2}) +([^ ]+) +([0-9]{4})$', 1), 2, '0'),
            '%Y-%m-%d')) AS DATE) AS first_day
    FROM p
),
g AS (
    SELECT
        CASE
            WHEN first_day IS NOT NULL THEN strftime(first_day, '%Y-%m')
            WHEN lower(t) = 'сегодня' THEN 'today'
            WHEN lower(t) = 'вчера' THEN 'yesterday'
            WHEN regexp_full_match(coalesce(t, ''), '[0-9]{1,2} +[^ ]+') THEN 'no year'
            ELSE 'unknown'
        END AS period,
        first_day,
        price
    FROM d
)
SELECT period, max(first_day) AS first_day, count(*) AS listings, avg(price) AS mean_price,
       quantile_cont(price, 0.5) AS median_price
FROM g
GROUP BY period
ORDER BY first_day NULLS LAST, period
