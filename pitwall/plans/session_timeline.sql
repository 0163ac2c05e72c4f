-- All events of every session, and for each the highest lap begun by then.
WITH l AS (
  SELECT DISTINCT meeting_key, session_key, driver_number, lap_number, lap_duration,
         coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS began
  FROM laps),
t AS (
  SELECT *, make_timestamp(epoch_us(began) + CAST(round(lap_duration * 1e6) AS BIGINT)) AS date FROM l
  WHERE began IS NOT NULL AND lap_duration IS NOT NULL),
p AS (
  SELECT meeting_key, session_key, driver_number, t AS date, min(position) AS position FROM (
    SELECT *, coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS t FROM positions)
  WHERE t IS NOT NULL AND position IS NOT NULL GROUP BY ALL),
moves AS (SELECT *, lag(position) OVER (PARTITION BY meeting_key, session_key, driver_number ORDER BY date) AS before FROM p),
events AS (
  SELECT meeting_key, session_key, coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         'message' AS kind, driver_number, CAST(NULL AS DOUBLE) AS value, message AS text
  FROM (SELECT DISTINCT * FROM race_control)
  UNION ALL
  SELECT meeting_key, session_key, coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC',
         'pit', driver_number, pit_duration, NULL
  FROM (SELECT DISTINCT * FROM pit)
  UNION ALL
  SELECT meeting_key, session_key, date, 'position', driver_number, position, NULL FROM moves WHERE position <> before
  UNION ALL
  SELECT meeting_key, session_key, date, 'fastest_lap', driver_number, lap_duration, NULL FROM t
  WHERE NOT EXISTS (
    SELECT 1 FROM t o WHERE o.session_key = t.session_key AND o.date <= t.date AND o.lap_duration <= t.lap_duration
      AND (o.driver_number <> t.driver_number OR o.lap_number <> t.lap_number)))
SELECT e.meeting_key, e.session_key, e.date, max(l.lap_number) AS race_lap, e.kind, e.driver_number, e.value, e.text
FROM (SELECT *, row_number() OVER () AS id FROM events WHERE date IS NOT NULL) e
LEFT JOIN l ON l.session_key = e.session_key AND l.began <= e.date
GROUP BY e.id, e.meeting_key, e.session_key, e.date, e.kind, e.driver_number, e.value, e.text
