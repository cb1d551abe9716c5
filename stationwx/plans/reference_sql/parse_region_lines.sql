WITH l AS (
  SELECT delivery_id, line_no, file_name, line, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines WHERE file_kind = 'region'
), p AS (
  SELECT delivery_id, line_no, NULLIF(regexp_extract(file_name, '^stations-(.*)\.csv$', 1), '') AS county,
         CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station
  FROM l
)
SELECT delivery_id, line_no, county, station FROM p WHERE station IS NOT NULL
