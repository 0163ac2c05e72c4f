-- Least-squares lap time against tyre age per session and compound.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number, stint_number
                                 ORDER BY lap_end DESC NULLS LAST, lap_start DESC NULLS LAST,
                                          compound ASC NULLS LAST, tyre_age_at_start ASC NULLS LAST) AS rn
    FROM stints) WHERE rn = 1 AND compound IS NOT NULL AND tyre_age_at_start IS NOT NULL),
l AS (SELECT DISTINCT ON (meeting_key, session_key, driver_number, lap_number) * FROM laps),
pts AS (
  SELECT s.meeting_key, s.session_key, s.compound,
         CAST(s.tyre_age_at_start + l.lap_number - s.lap_start AS DOUBLE) AS x, l.lap_duration AS y
  FROM s JOIN l ON l.meeting_key = s.meeting_key AND l.session_key = s.session_key
               AND l.driver_number = s.driver_number AND s.lap_start <= l.lap_number
               AND (s.lap_end IS NULL OR l.lap_number <= s.lap_end)
  WHERE l.lap_duration IS NOT NULL AND l.lap_number > 1 AND NOT coalesce(l.is_pit_out_lap, false)),
g AS (
  SELECT meeting_key, session_key, compound, count(*) AS points,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my
  FROM pts GROUP BY ALL)
SELECT meeting_key, session_key, compound, CAST(points AS BIGINT) AS points,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM g
