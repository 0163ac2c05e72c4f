-- Top speeds per entry with a speed-trap reading, ranked within the session.
WITH g AS (
  SELECT meeting_key, session_key, driver_number, max(st_speed) AS top_speed,
         max(i1_speed) AS max_i1, max(i2_speed) AS max_i2
  FROM laps GROUP BY ALL HAVING max(st_speed) IS NOT NULL)
SELECT *, CAST(rank() OVER (PARTITION BY meeting_key, session_key ORDER BY top_speed DESC) AS INTEGER) AS speed_rank
FROM g
