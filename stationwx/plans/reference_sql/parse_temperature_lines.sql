WITH l AS (
  SELECT delivery_id, line_no, file_name, line, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines WHERE file_kind = 'temperature'
), p AS (
  SELECT delivery_id, line_no, len(f) AS n_fields,
         CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station,
         CASE WHEN regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[2] AS DATE) END AS obs_date,
         CASE WHEN (CASE WHEN regexp_matches(split_part(coalesce(f[3], ''), ':', 1), '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(split_part(f[3], ':', 1)) AS INT) END) BETWEEN 0 AND 23 THEN (CASE WHEN regexp_matches(split_part(coalesce(f[3], ''), ':', 1), '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(split_part(f[3], ':', 1)) AS INT) END) END AS obs_hour,
         CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS value
  FROM l
)
SELECT delivery_id, line_no, station, obs_date, obs_hour, value FROM p
WHERE n_fields >= 4 AND station IS NOT NULL AND obs_date IS NOT NULL AND value IS NOT NULL AND obs_hour IS NOT NULL
