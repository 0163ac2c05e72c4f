-- Laps of each stint by lap range; pace over timed laps that are not pit out-laps.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number, stint_number
                                 ORDER BY lap_end DESC NULLS LAST, lap_start DESC NULLS LAST,
                                          compound ASC NULLS LAST, tyre_age_at_start ASC NULLS LAST) AS rn
    FROM stints) WHERE rn = 1),
l AS (SELECT DISTINCT ON (meeting_key, session_key, driver_number, lap_number) * FROM laps),
pairs AS (
  SELECT s.meeting_key, s.session_key, s.driver_number, s.stint_number, l.lap_duration, l.is_pit_out_lap
  FROM s JOIN l ON l.meeting_key = s.meeting_key AND l.session_key = s.session_key
               AND l.driver_number = s.driver_number AND s.lap_start <= l.lap_number
               AND (s.lap_end IS NULL OR l.lap_number <= s.lap_end)),
g AS (
  SELECT meeting_key, session_key, driver_number, stint_number, count(*) AS laps_found,
         count(*) FILTER (WHERE lap_duration IS NOT NULL AND NOT coalesce(is_pit_out_lap, false)) AS pace_laps,
         avg(lap_duration) FILTER (WHERE lap_duration IS NOT NULL AND NOT coalesce(is_pit_out_lap, false)) AS mean_lap,
         min(lap_duration) FILTER (WHERE lap_duration IS NOT NULL AND NOT coalesce(is_pit_out_lap, false)) AS best_lap
  FROM pairs GROUP BY ALL)
SELECT s.meeting_key, s.session_key, s.driver_number, s.stint_number, s.compound, s.lap_start, s.lap_end,
       CAST(coalesce(g.laps_found, 0) AS BIGINT) AS laps_found,
       CAST(coalesce(g.pace_laps, 0) AS BIGINT) AS pace_laps, g.mean_lap, g.best_lap
FROM s LEFT JOIN g USING (meeting_key, session_key, driver_number, stint_number)
