WITH l AS (
  SELECT delivery_id, line_no, file_kind, file_name, line, received_at,
         string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines
), p AS (
  SELECT delivery_id, line_no, received_at, len(f) AS n_fields, CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station, f[2] AS station_name,
         CASE WHEN regexp_matches(f[3], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS height_m, CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS lat, CASE WHEN regexp_matches(f[5], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(f[8], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS elevation_m,
         CASE WHEN regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[6] AS DATE) END AS active_from, CASE WHEN regexp_matches(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[7] AS DATE) END AS active_to
  FROM l WHERE file_kind = 'stations'
), w AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station ORDER BY received_at DESC, delivery_id DESC, line_no DESC) AS rn
    FROM p WHERE n_fields >= 5 AND station IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  ) WHERE rn = 1
)
SELECT station, station_name, height_m, lat, lon, elevation_m, active_from, active_to,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM stations WHERE station NOT IN (SELECT station FROM w)
UNION ALL
SELECT station, station_name, height_m, lat, lon, elevation_m, active_from, active_to, received_at AS updated_at
FROM w
