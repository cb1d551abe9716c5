WITH v AS (
  SELECT station, obs_date, obs_time, value, quality, loaded_at,
         ROW_NUMBER() OVER (PARTITION BY station, obs_date, obs_time
                            ORDER BY loaded_at DESC, value DESC NULLS LAST, quality ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY station, obs_date, obs_time) AS n_versions
  FROM precipitation_readings
)
SELECT station, obs_date, obs_time, value, quality, loaded_at, n_versions FROM v WHERE rn = 1
