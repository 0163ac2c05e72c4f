-- Race result for circuit text 'Kestrel Bay', session name 'Race' and patch car 40.
WITH chosen AS (
  SELECT DISTINCT session_key FROM sessions
  WHERE contains(circuit_short_name, 'Kestrel Bay') AND session_name = 'Race'),
st AS (
  SELECT * FROM stints WHERE session_key IN (SELECT session_key FROM chosen)),
last_stint AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY stint_number DESC NULLS LAST, lap_end DESC NULLS LAST,
                                          lap_start DESC NULLS LAST, compound ASC NULLS LAST,
                                          tyre_age_at_start ASC NULLS LAST) AS rn
    FROM st) WHERE rn = 1),
pos AS (
  SELECT meeting_key, session_key, driver_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         position
  FROM positions WHERE session_key IN (SELECT session_key FROM chosen)),
latest AS (
  SELECT meeting_key, session_key, driver_number, position FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY date DESC NULLS LAST, position ASC NULLS LAST) AS rn
    FROM pos) WHERE rn = 1),
counts AS (
  SELECT meeting_key, session_key, driver_number, CAST(count(position) AS BIGINT) AS number_of_positions
  FROM pos GROUP BY meeting_key, session_key, driver_number),
complete AS (
  SELECT * FROM drivers
  WHERE session_key IS NOT NULL AND meeting_key IS NOT NULL AND driver_number IS NOT NULL
    AND broadcast_name IS NOT NULL AND country_code IS NOT NULL AND first_name IS NOT NULL
    AND full_name IS NOT NULL AND headshot_url IS NOT NULL AND last_name IS NOT NULL
    AND name_acronym IS NOT NULL AND team_colour IS NOT NULL AND team_name IS NOT NULL),
roster AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY broadcast_name
                                 ORDER BY session_key, driver_number, meeting_key, country_code,
                                          first_name, full_name, headshot_url, last_name,
                                          name_acronym, team_colour, team_name) AS rn
    FROM complete) WHERE rn = 1),
by_number AS (
  SELECT driver_number, full_name, team_name FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY broadcast_name) AS rn2
    FROM roster) WHERE rn2 = 1),
patch AS (
  SELECT driver_number, full_name, team_name FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_number
                                 ORDER BY session_key, meeting_key, broadcast_name NULLS LAST,
                                          country_code NULLS LAST, first_name NULLS LAST,
                                          full_name NULLS LAST, headshot_url NULLS LAST,
                                          last_name NULLS LAST, name_acronym NULLS LAST,
                                          team_colour NULLS LAST, team_name NULLS LAST) AS rn
    FROM drivers WHERE driver_number IN (40)) WHERE rn = 1),
names AS (
  SELECT coalesce(p.driver_number, b.driver_number) AS driver_number,
         CASE WHEN p.driver_number IS NOT NULL THEN p.full_name ELSE b.full_name END AS full_name,
         CASE WHEN p.driver_number IS NOT NULL THEN p.team_name ELSE b.team_name END AS team_name
  FROM by_number b FULL OUTER JOIN patch p ON b.driver_number = p.driver_number)
SELECT s.meeting_key, s.session_key, l.position, n.full_name, s.driver_number, n.team_name,
       s.stint_number, CAST(s.lap_end - s.lap_start AS INTEGER) AS stint_duration, s.compound,
       c.number_of_positions
FROM last_stint s
LEFT JOIN latest l USING (meeting_key, session_key, driver_number)
LEFT JOIN counts c USING (meeting_key, session_key, driver_number)
LEFT JOIN names n ON n.driver_number = s.driver_number
ORDER BY s.meeting_key, s.session_key, l.position ASC NULLS FIRST, s.driver_number
