-- Finishes per driver over all Race sessions: latest dated position of each entry.
WITH races AS (SELECT DISTINCT session_key FROM sessions WHERE session_name = 'Race'),
p AS (
  SELECT meeting_key, session_key, driver_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         position
  FROM positions WHERE session_key IN (SELECT session_key FROM races)),
finish AS (
  SELECT meeting_key, session_key, driver_number, position AS finish FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY date DESC, position ASC) AS rn
    FROM p WHERE date IS NOT NULL AND position IS NOT NULL) WHERE rn = 1),
who AS (SELECT DISTINCT session_key, driver_number, trim(full_name) AS full_name FROM drivers)
SELECT w.full_name, f.driver_number, CAST(count(*) AS BIGINT) AS races,
       CAST(count(*) FILTER (WHERE finish = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE finish <= 3) AS BIGINT) AS podiums,
       min(finish) AS best_finish
FROM finish f LEFT JOIN who w ON w.session_key = f.session_key AND w.driver_number = f.driver_number
GROUP BY w.full_name, f.driver_number
