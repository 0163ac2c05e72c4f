-- Pairs of cars within 20 units horizontally in the same whole UTC second.
WITH s AS (
  SELECT meeting_key, session_key, driver_number, x, y,
         epoch(date_trunc('second', coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC')) AS sec
  FROM (SELECT DISTINCT meeting_key, session_key, driver_number, date, x, y, z FROM locations
        WHERE NOT (x = 0 AND y = 0 AND z = 0))),
k AS (SELECT * FROM s WHERE sec IS NOT NULL),
p AS (
  SELECT a.meeting_key, a.session_key, a.driver_number AS car_a, b.driver_number AS car_b, a.sec,
         sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS dist
  FROM k a JOIN k b ON a.meeting_key = b.meeting_key AND a.session_key = b.session_key
                   AND a.sec = b.sec AND a.driver_number < b.driver_number)
SELECT meeting_key, session_key, car_a, car_b, CAST(count(DISTINCT sec) AS BIGINT) AS seconds,
       min(dist) AS min_distance
FROM p WHERE dist <= 20 GROUP BY ALL
