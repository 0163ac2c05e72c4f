-- Fastest timed lap per entry (ties: lowest lap number) and its rank in the session.
WITH l AS (SELECT DISTINCT ON (meeting_key, session_key, driver_number, lap_number) * FROM laps),
timed AS (SELECT * FROM l WHERE lap_duration IS NOT NULL),
best AS (
  SELECT meeting_key, session_key, driver_number, lap_number, lap_duration FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY lap_duration, lap_number) AS rn FROM timed) WHERE rn = 1),
counts AS (
  SELECT meeting_key, session_key, driver_number, CAST(count(*) AS BIGINT) AS timed_laps
  FROM timed GROUP BY ALL)
SELECT b.meeting_key, b.session_key, b.driver_number, b.lap_number, b.lap_duration, c.timed_laps,
       CAST(rank() OVER (PARTITION BY b.meeting_key, b.session_key ORDER BY b.lap_duration) AS INTEGER) AS session_rank
FROM best b JOIN counts c USING (meeting_key, session_key, driver_number)
