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
), v AS (
  SELECT station, obs_date, obs_time, value, quality, loaded_at FROM temperature_readings
  UNION ALL
  SELECT station, obs_date, obs_time, value, quality, received_at AS loaded_at FROM p
  WHERE file_kind = 'temperature' AND n_fields >= 4 AND station IS NOT NULL AND obs_date IS NOT NULL
    AND obs_hour IS NOT NULL AND value IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station, obs_date, obs_time
                               ORDER BY loaded_at DESC, value DESC NULLS LAST, quality ASC NULLS LAST) AS rn
  FROM v
)
SELECT station, obs_date, obs_time, value, quality, loaded_at FROM ranked WHERE rn = 1
