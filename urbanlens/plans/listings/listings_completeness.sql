-- Present and missing counts per attribute of the stored listing rows.
WITH t AS (SELECT count(*) AS total FROM listing_rows)
SELECT 'rooms' AS column_name, t.total, count(*) FILTER (WHERE rooms IS NOT NULL AND rooms <> '') AS present,
    t.total - count(*) FILTER (WHERE rooms IS NOT NULL AND rooms <> '') AS missing,
    100.0 * (t.total - count(*) FILTER (WHERE rooms IS NOT NULL AND rooms <> '')) / t.total AS missing_pct
FROM listing_rows, t GROUP BY t.total
UNION ALL
SELECT 'district' AS column_name, t.total, count(*) FILTER (WHERE district IS NOT NULL AND district <> '') AS present,
    t.total - count(*) FILTER (WHERE district IS NOT NULL AND district <> '') AS missing,
    100.0 * (t.total - count(*) FILTER (WHERE district IS NOT NULL AND district <> '')) / t.total AS missing_pct
FROM listing_rows, t GROUP BY t.total
UNION ALL
SELECT 'subdistrict' AS column_name, t.total, count(*) FILTER (WHERE subdistrict IS NOT NULL AND subdistrict <> '') AS present,
    t.total - count(*) FILTER (WHERE subdistrict IS NOT NULL AND subdistrict <> '') AS missing,
    100.0 * (t.total - count(*) FILTER (WHERE subdistrict IS NOT NULL AND subdistrict <> '')) / t.total AS missing_pct
FROM listing_rows, t GROUP BY t.total
UNION ALL
SELECT 'area_m2' AS column_name, t.total, count(*) FILTER (WHERE area_m2 IS NOT NULL AND area_m2 <> '') AS present,
    t.total - count(*) FILTER (WHERE area_m2 IS NOT NULL AND area_m2 <> '') AS missing,
    100.0 * (t.total - count(*) FILTER (WHERE area_m2 IS NOT NULL AND area_m2 <> '')) / t.total AS missing_pct
FROM listing_rows, t GROUP BY t.total
UNION ALL
SELECT 'floor' AS column_name, t.total, count(*) FILTER (WHERE floor IS NOT NULL AND floor <> '') AS present,
    t.total - count(*) FILTER (WHERE floor IS NOT NULL AND floor <> '') AS missing,
    100.0 * (t.total - count(*) FILTER (WHERE floor IS NOT NULL AND floor <> '')) / t.total AS missing_pct
FROM listing_rows, t GROUP BY t.total
