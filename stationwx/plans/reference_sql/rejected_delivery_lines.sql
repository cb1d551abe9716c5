WITH l AS (
  SELECT delivery_id, line_no, file_kind, file_name, line, received_at,
         string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines
), p AS (
  SELECT delivery_id, line_no, file_kind, file_name, line, received_at, len(f) AS n_fields,
         CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station, CASE WHEN regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[2] AS DATE) END AS obs_date, CASE WHEN (CASE WHEN regexp_matches(split_part(coalesce(f[3], ''), ':', 1), '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(split_part(f[3], ':', 1)) AS INT) END) BETWEEN 0 AND 23 THEN (CASE WHEN regexp_matches(split_part(coalesce(f[3], ''), ':', 1), '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(split_part(f[3], ':', 1)) AS INT) END) END AS obs_hour, CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS value,
         trim(f[3]) AS obs_time, NULLIF(trim(f[5]), '') AS quality,
         CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS lat, CASE WHEN regexp_matches(f[5], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS lon
  FROM l
), r AS (
  SELECT delivery_id, line_no, file_kind, line,
         CASE
           WHEN file_kind = 'temperature' THEN
             CASE WHEN n_fields < 4 THEN 'too few fields'
                  WHEN station IS NULL THEN 'station is not an integer'
                  WHEN obs_date IS NULL THEN 'date is not a valid yyyy-MM-dd date'
                  WHEN obs_hour IS NULL THEN 'hour is not an integer from 0 to 23'
                  WHEN value IS NULL THEN 'value is not a finite decimal number' END
           WHEN file_kind = 'precipitation' THEN
             CASE WHEN n_fields < 4 THEN 'too few fields'
                  WHEN station IS NULL THEN 'station is not an integer'
                  WHEN obs_date IS NULL THEN 'date is not a valid yyyy-MM-dd date'
                  WHEN value IS NULL THEN 'value is not a finite decimal number' END
           WHEN file_kind = 'stations' THEN
             CASE WHEN n_fields < 5 THEN 'too few fields'
                  WHEN station IS NULL THEN 'station is not an integer'
                  WHEN lat IS NULL THEN 'latitude is not a finite decimal number'
                  WHEN lon IS NULL THEN 'longitude is not a finite decimal number' END
           WHEN file_kind = 'region' THEN
             CASE WHEN station IS NULL THEN 'station is not an integer' END
           ELSE 'unknown file kind'
         END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
