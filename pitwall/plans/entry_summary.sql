-- Laps run, fastest lap, stints, pit visits and final running position per entry.
WITH keys AS (
  SELECT meeting_key, session_key, driver_number FROM laps
  UNION SELECT meeting_key, session_key, driver_number FROM stints
  UNION SELECT meeting_key, session_key, driver_number FROM pit
  UNION SELECT meeting_key, session_key, driver_number FROM positions),
l AS (SELECT meeting_key, session_key, driver_number, max(lap_number) AS laps_run,
             min(lap_duration) AS fastest_lap FROM laps GROUP BY ALL),
s AS (SELECT meeting_key, session_key, driver_number, count(DISTINCT stint_number) AS stints
      FROM stints GROUP BY ALL),
pt AS (SELECT meeting_key, session_key, driver_number, count(*) AS pit_stops
       FROM (SELECT DISTINCT * FROM pit) GROUP BY ALL),
p AS (
  SELECT meeting_key, session_key, driver_number, position,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM positions),
fp AS (
  SELECT meeting_key, session_key, driver_number, position AS final_position FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY d DESC, position ASC NULLS LAST) AS rn
    FROM p WHERE d IS NOT NULL) WHERE rn = 1)
SELECT k.meeting_key, k.session_key, k.driver_number, l.laps_run, l.fastest_lap,
       CAST(coalesce(s.stints, 0) AS BIGINT) AS stints, CAST(coalesce(pt.pit_stops, 0) AS BIGINT) AS pit_stops,
       fp.final_position
FROM keys k
LEFT JOIN l USING (meeting_key, session_key, driver_number)
LEFT JOIN s USING (meeting_key, session_key, driver_number)
LEFT JOIN pt USING (meeting_key, session_key, driver_number)
LEFT JOIN fp USING (meeting_key, session_key, driver_number)
