WITH l AS (
  SELECT file_kind, received_at, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines WHERE file_kind IN ('temperature', 'precipitation')
), p AS (
  SELECT file_kind, received_at, len(f) AS n_fields, trim(f[3]) AS obs_time, NULLIF(trim(f[5]), '') AS quality,
         CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station,
         CASE WHEN regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[2] AS DATE) END AS obs_date,
         CASE WHEN regexp_matches(split_part(coalesce(f[3], ''), ':', 1), '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(split_part(f[3], ':', 1)) AS INT) END AS obs_hour,
         CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS value
  FROM l
), v AS (
  SELECT 'temperature' AS kind, station, obs_date, obs_time, value, loaded_at FROM temperature_readings
  UNION ALL SELECT 'precipitation', station, obs_date, obs_time, value, loaded_at FROM precipitation_readings
  UNION ALL SELECT file_kind, station, obs_date, NULLIF(obs_time, ''), value, received_at FROM p
  WHERE n_fields >= 4 AND station IS NOT NULL AND obs_date IS NOT NULL AND value IS NOT NULL
    AND (file_kind = 'precipitation' OR obs_hour BETWEEN 0 AND 23)
), w AS (
  SELECT kind, station, obs_date, first(value ORDER BY loaded_at DESC, value DESC NULLS LAST) AS value
  FROM v GROUP BY kind, station, obs_date, obs_time
), d AS (
  SELECT kind, station, obs_date, CAST(min(value) + max(value) AS DECIMAL(18,6)) AS s2, sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM w WHERE value IS NOT NULL AND obs_date >= DATE '1950-01-01' AND obs_date < DATE '2017-01-01' GROUP BY 1, 2, 3
), s AS (
  SELECT kind, station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
         CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp, CAST(sum(total) AS DOUBLE) AS total
  FROM d GROUP BY 1, 2, 3, 4
), c AS (
  SELECT county, year, month, avg(mean_temp) FILTER (kind = 'temperature') AS mean_temp,
         avg(total) FILTER (kind = 'precipitation' AND year >= 1993) AS mean_precip
  FROM s JOIN (SELECT DISTINCT county, station FROM region_stations) m ON s.station = m.station GROUP BY 1, 2, 3
)
SELECT county, year, month, mean_temp, mean_temp - avg(mean_temp) FILTER (year <= 1980) OVER n AS temp_anomaly,
       mean_precip, mean_precip - avg(mean_precip) OVER n AS precip_anomaly
FROM c WHERE mean_temp IS NOT NULL OR mean_precip IS NOT NULL WINDOW n AS (PARTITION BY county, month)
