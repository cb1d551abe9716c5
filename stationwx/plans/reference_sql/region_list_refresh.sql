WITH l AS (
  SELECT delivery_id, line_no, file_kind, file_name, line, received_at,
         string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM delivery_lines
), p AS (
  SELECT delivery_id, received_at, NULLIF(regexp_extract(file_name, '^stations-(.*)\.csv$', 1), '') AS county,
         CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station, f[2] AS station_name
  FROM l WHERE file_kind = 'region'
), files AS (
  SELECT DISTINCT county, delivery_id, received_at FROM p
), latest AS (
  SELECT county, delivery_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY county ORDER BY received_at DESC, delivery_id DESC) AS rn FROM files
  ) WHERE rn = 1
), delivered AS (
  SELECT p.county, p.station, p.station_name FROM p JOIN latest ON p.county = latest.county
    AND p.delivery_id = latest.delivery_id
  WHERE p.station IS NOT NULL
), kept AS (
  SELECT county, station, station_name FROM region_stations
  WHERE county NOT IN (SELECT county FROM latest WHERE county IS NOT NULL)
)
SELECT county, station, min(station_name) AS station_name
FROM (SELECT * FROM delivered UNION ALL SELECT * FROM kept)
GROUP BY county, station
