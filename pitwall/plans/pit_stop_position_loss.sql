-- Position just before (at or before) and just after (strictly after) each distinct pit visit.
WITH p AS (
  SELECT DISTINCT meeting_key, session_key, driver_number, CAST(lap_number AS INTEGER) AS lap_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS pit_date,
         pit_duration, date AS raw_date
  FROM pit),
pp AS (SELECT * FROM p WHERE pit_date IS NOT NULL),
pos AS (
  SELECT meeting_key, session_key, driver_number, position,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM positions WHERE position IS NOT NULL),
b AS (
  SELECT pp.*, (SELECT position FROM pos
                WHERE pos.meeting_key = pp.meeting_key AND pos.session_key = pp.session_key
                  AND pos.driver_number = pp.driver_number AND pos.d IS NOT NULL AND pos.d <= pp.pit_date
                ORDER BY pos.d DESC, pos.position ASC LIMIT 1) AS position_before,
               (SELECT position FROM pos
                WHERE pos.meeting_key = pp.meeting_key AND pos.session_key = pp.session_key
                  AND pos.driver_number = pp.driver_number AND pos.d IS NOT NULL AND pos.d > pp.pit_date
                ORDER BY pos.d ASC, pos.position ASC LIMIT 1) AS position_after
  FROM pp)
SELECT meeting_key, session_key, driver_number, lap_number, pit_date, pit_duration,
       position_before, position_after, CAST(position_after - position_before AS INTEGER) AS places_lost
FROM b
