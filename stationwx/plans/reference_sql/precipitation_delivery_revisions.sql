WITH l AS (
  SELECT received_at, string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM delivery_lines WHERE file_kind = 'precipitation'
), p AS (
  SELECT received_at, len(f) AS n_fields, CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS station,
         CASE WHEN regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[2] AS DATE) END AS obs_date,
         CASE WHEN regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS value, nullif(trim(f[3]), '') AS obs_time
  FROM l
), v AS (
  SELECT station, obs_date, obs_time, value, loaded_at, true AS known FROM precipitation_readings
  UNION ALL
  SELECT station, obs_date, obs_time, value, received_at, false FROM p
  WHERE n_fields >= 4 AND station IS NOT NULL AND obs_date IS NOT NULL AND value IS NOT NULL
), winners AS (
  SELECT station, obs_date, obs_time, bool_or(known) AS existed,
         first(value ORDER BY loaded_at DESC, value DESC NULLS LAST) AS new, first(value ORDER BY known DESC, loaded_at DESC, value DESC NULLS LAST) AS old
  FROM v GROUP BY 1, 2, 3
)
SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       CAST(sum(CAST(old AS DECIMAL(18,6))) FILTER (existed) AS DOUBLE) AS old_precip, CAST(sum(CAST(new AS DECIMAL(18,6))) AS DOUBLE) AS new_precip,
       count(*) FILTER (NOT existed OR old IS DISTINCT FROM new) AS n_changed
FROM winners WHERE year(obs_date) BETWEEN 1993 AND 2016 GROUP BY 1, 2, 3 HAVING count(*) FILTER (NOT existed OR old IS DISTINCT FROM new) > 0
