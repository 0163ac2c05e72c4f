-- Weather ranges and rain share per session.
SELECT meeting_key, session_key, CAST(count(*) AS BIGINT) AS readings,
       min(air_temperature) AS min_air, max(air_temperature) AS max_air, avg(air_temperature) AS mean_air,
       min(track_temperature) AS min_track, max(track_temperature) AS max_track,
       max(wind_speed) AS max_wind,
       CASE WHEN count(rainfall) > 0 THEN count(*) FILTER (WHERE rainfall > 0) / count(rainfall) END AS rain_share,
       min(coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS first_reading,
       max(coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS last_reading
FROM weather GROUP BY meeting_key, session_key
