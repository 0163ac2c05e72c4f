-- Classification of every race from lap records: each rank counts the cars that are ahead.
WITH l AS (
  SELECT DISTINCT meeting_key, session_key, driver_number, lap_number,
         epoch_us(coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS began,
         coalesce(lap_duration, duration_sector_1 + duration_sector_2 + duration_sector_3) AS lasted
  FROM laps WHERE session_key IN (SELECT session_key FROM sessions WHERE session_name = 'Race')),
e AS (
  SELECT a.*, coalesce(began + CAST(round(lasted * 1e6) AS BIGINT), (
           SELECT min(b.began) FROM l b
           WHERE b.session_key = a.session_key AND b.driver_number = a.driver_number AND b.lap_number = a.lap_number + 1)) AS ended
  FROM l a),
f AS (
  SELECT meeting_key, session_key, driver_number, max(lap_number) AS laps, arg_max(ended, lap_number) AS finished
  FROM e WHERE ended IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, 1 + (SELECT count(*) FROM f o WHERE o.session_key = f.session_key
                 AND (o.laps > f.laps OR (o.laps = f.laps AND o.finished < f.finished))) AS rank
  FROM f)
SELECT r.meeting_key, r.session_key, r.driver_number, CAST(r.rank AS INTEGER) AS rank, r.laps,
       make_timestamp(r.finished) AS finished, w.laps - r.laps AS laps_behind,
       CASE WHEN w.laps = r.laps THEN (r.finished - w.finished) / 1e6 END AS gap,
       r.laps >= w.laps * 9 // 10 AS classified
FROM r JOIN (SELECT DISTINCT session_key, laps, finished FROM r WHERE rank = 1) w ON w.session_key = r.session_key
