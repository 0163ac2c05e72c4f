-- 3-D distance between consecutive on-track samples per entry.
WITH s AS (
  SELECT meeting_key, session_key, driver_number, x, y, z,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM (SELECT DISTINCT meeting_key, session_key, driver_number, date, x, y, z FROM locations)
  WHERE NOT (x = 0 AND y = 0 AND z = 0)),
k AS (SELECT * FROM s WHERE d IS NOT NULL),
q AS (
  SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py, lag(z) OVER w AS pz
  FROM k WINDOW w AS (PARTITION BY meeting_key, session_key, driver_number ORDER BY d, x, y, z))
SELECT meeting_key, session_key, driver_number, CAST(count(*) AS BIGINT) AS samples,
       coalesce(sum(sqrt((x - px) ^ 2 + (y - py) ^ 2 + (z - pz) ^ 2)), 0.0) AS distance,
       min(d) AS first_sample, max(d) AS last_sample
FROM q GROUP BY meeting_key, session_key, driver_number
