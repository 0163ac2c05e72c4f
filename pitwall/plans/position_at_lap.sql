-- Each lap with the car's latest running position at or before the lap's start.
WITH l AS (
  SELECT meeting_key, session_key, driver_number, lap_number,
         coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS t
  FROM (SELECT DISTINCT ON (meeting_key, session_key, driver_number, lap_number) * FROM laps)),
p AS (
  SELECT meeting_key, session_key, driver_number, position,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS pd
  FROM positions WHERE position IS NOT NULL),
m AS (
  SELECT l.meeting_key, l.session_key, l.driver_number, l.lap_number, p.position, p.pd,
         row_number() OVER (PARTITION BY l.meeting_key, l.session_key, l.driver_number, l.lap_number
                            ORDER BY p.pd DESC NULLS LAST, p.position ASC NULLS LAST) AS rn
  FROM l LEFT JOIN p ON p.meeting_key = l.meeting_key AND p.session_key = l.session_key
                    AND p.driver_number = l.driver_number AND p.pd IS NOT NULL AND p.pd <= l.t)
SELECT meeting_key, session_key, driver_number, lap_number, position, pd AS position_date
FROM m WHERE rn = 1
