WITH l AS (
  SELECT delivery_id, line_no, file_name, line, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines WHERE file_kind = 'stations'
), p AS (
  SELECT delivery_id, line_no, len(f) AS n_fields, CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station, CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS lat, CASE WHEN regexp_matches(f[5], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS lon FROM l
)
SELECT delivery_id, line_no, station, lat, lon FROM p
WHERE n_fields >= 5 AND station IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
