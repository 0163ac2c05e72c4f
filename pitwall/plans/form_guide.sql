-- Race entries with qualifying rank and earlier finishes, each looked up on its own.
WITH s AS (
  SELECT DISTINCT session_key, session_name, circuit_key,
         coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date
  FROM sessions),
q AS (
  SELECT meeting_key, driver_number, min(lap_duration) AS best FROM laps
  WHERE session_key IN (SELECT session_key FROM s WHERE session_name = 'Qualifying') AND lap_duration IS NOT NULL GROUP BY ALL),
p AS (
  SELECT session_key, driver_number, position,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date
  FROM positions WHERE position IS NOT NULL),
f AS (
  SELECT DISTINCT ON (session_key, driver_number) session_key, driver_number, position AS finish
  FROM p WHERE date IS NOT NULL ORDER BY session_key, driver_number, date DESC, position),
e AS (
  SELECT DISTINCT d.meeting_key, session_key, d.driver_number, trim(full_name) AS full_name, circuit_key, date, finish
  FROM drivers d JOIN s USING (session_key) LEFT JOIN f USING (session_key, driver_number) WHERE session_name = 'Race'),
o AS (
  SELECT e.session_key, e.driver_number, count(*) AS races,
         list(h.finish ORDER BY h.date DESC, h.session_key DESC, h.driver_number DESC)[1:5] AS recent,
         min(h.finish) FILTER (WHERE h.circuit_key = e.circuit_key) AS circuit_best
  FROM e JOIN e h ON h.full_name IS NOT DISTINCT FROM e.full_name AND h.date < e.date AND h.finish IS NOT NULL GROUP BY ALL)
SELECT e.meeting_key, e.session_key, e.driver_number, e.full_name,
       CASE WHEN q.best IS NOT NULL THEN
         CAST(1 + (SELECT count(*) FROM q x WHERE x.meeting_key = e.meeting_key AND x.best < q.best) AS INTEGER) END AS qualifying_rank,
       coalesce(o.races, 0) AS earlier_races, list_avg(o.recent) AS recent_mean, o.circuit_best, e.finish
FROM e LEFT JOIN q ON q.meeting_key = e.meeting_key AND q.driver_number = e.driver_number
LEFT JOIN o ON o.session_key = e.session_key AND o.driver_number = e.driver_number
