WITH register AS (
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
), readings AS (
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
), target AS (
  SELECT CAST(max(received_at) AT TIME ZONE 'UTC' AS DATE) + 1 AS day FROM delivery_lines WHERE file_kind = 'temperature'
), h AS (
  SELECT r.obs_date, r.obs_hour, r.value, s.lat, s.lon, t.day
  FROM readings r JOIN register s ON s.station = r.station JOIN target t ON r.obs_date < t.day
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
), hours AS (SELECT CAST(unnest(range(4, 25, 2)) AS INT) AS hour),
w AS (SELECT day, hour, value, exp(-pow(2 * 6367.0 * asin(sqrt(least(pow(sin((radians(h.lat) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(h.lat)) * pow(sin((radians(h.lon) - radians(14.826)) / 2), 2), 1.0))) / 150.0, 2)) * exp(-pow((day - obs_date) / 10.0, 2)) * exp(-pow(abs(hour - obs_hour) * 3600 / 14400.0, 2)) AS wt
      FROM h CROSS JOIN hours)
SELECT day AS forecast_date, hour, CASE WHEN sum(wt) = 0 THEN NULL ELSE sum(wt * value) / sum(wt) END AS temp FROM w GROUP BY 1, 2
