-- First and last dated position per entry, places gained and best position.
WITH p AS (
  SELECT meeting_key, session_key, driver_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         position
  FROM positions),
kept AS (SELECT * FROM p WHERE date IS NOT NULL AND position IS NOT NULL),
firsts AS (
  SELECT meeting_key, session_key, driver_number, position AS start_position FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY date ASC, position ASC) AS rn FROM kept) WHERE rn = 1),
lasts AS (
  SELECT meeting_key, session_key, driver_number, position AS final_position FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY date DESC, position ASC) AS rn FROM kept) WHERE rn = 1),
best AS (
  SELECT meeting_key, session_key, driver_number, min(position) AS best_position
  FROM kept GROUP BY meeting_key, session_key, driver_number)
SELECT f.meeting_key, f.session_key, f.driver_number, start_position, final_position,
       CAST(start_position - final_position AS INTEGER) AS gained, best_position
FROM firsts f
JOIN lasts l USING (meeting_key, session_key, driver_number)
JOIN best b USING (meeting_key, session_key, driver_number)
