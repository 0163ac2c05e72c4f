-- Each lap with the session's latest weather reading at or before the lap's start.
WITH l AS (
  SELECT meeting_key, session_key, driver_number, lap_number, lap_duration,
         coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS t
  FROM (SELECT DISTINCT ON (meeting_key, session_key, driver_number, lap_number) * FROM laps)),
w AS (
  SELECT *, coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS wd
  FROM weather),
m AS (
  SELECT l.meeting_key, l.session_key, l.driver_number, l.lap_number, l.lap_duration,
         w.wd, w.air_temperature, w.track_temperature, w.rainfall, w.wind_speed,
         row_number() OVER (PARTITION BY l.meeting_key, l.session_key, l.driver_number, l.lap_number
                            ORDER BY w.wd DESC NULLS LAST, w.air_temperature ASC NULLS LAST) AS rn
  FROM l LEFT JOIN w ON w.meeting_key = l.meeting_key AND w.session_key = l.session_key
                    AND w.wd IS NOT NULL AND w.wd <= l.t)
SELECT meeting_key, session_key, driver_number, lap_number, lap_duration, wd AS weather_date,
       air_temperature, track_temperature, rainfall, wind_speed
FROM m WHERE rn = 1
