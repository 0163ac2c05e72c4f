-- Samples per 100-unit cell of each circuit's track map.
WITH s AS (
  SELECT l.*, c.circuit_key
  FROM (SELECT DISTINCT meeting_key, session_key, driver_number, date, x, y, z FROM locations
        WHERE NOT (x = 0 AND y = 0 AND z = 0)) l
  JOIN (SELECT DISTINCT session_key, circuit_key FROM sessions) c USING (session_key))
SELECT circuit_key, CAST(floor(x / 100) AS BIGINT) AS cell_x, CAST(floor(y / 100) AS BIGINT) AS cell_y,
       CAST(count(*) AS BIGINT) AS samples, CAST(count(DISTINCT session_key) AS BIGINT) AS sessions,
       CAST(count(DISTINCT driver_number) AS BIGINT) AS cars, avg(z) AS mean_z
FROM s GROUP BY ALL
