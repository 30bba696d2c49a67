-- Room count read from each listing title by the title pattern.
SELECT row_id,
    CASE WHEN regexp_matches(lower(title), '([0-9]+)[-\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(x|х)?(онали|комн|ком|xona)')
         THEN TRY_CAST(regexp_extract(lower(title), '([0-9]+)[-\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(x|х)?(онали|комн|ком|xona)', 1) AS BIGINT) END AS title_rooms
FROM listing_rows
