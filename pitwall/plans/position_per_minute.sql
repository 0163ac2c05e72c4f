-- Running position in effect at each whole UTC minute of an entry's dated positions.
WITH p AS (
  SELECT meeting_key, session_key, driver_number, position,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM positions),
r AS (SELECT * FROM p WHERE d IS NOT NULL AND position IS NOT NULL),
span AS (
  SELECT meeting_key, session_key, driver_number,
         CASE WHEN date_trunc('minute', min(d)) < min(d) THEN date_trunc('minute', min(d)) + INTERVAL 1 MINUTE
              ELSE date_trunc('minute', min(d)) END AS m0,
         date_trunc('minute', max(d)) AS m1
  FROM r GROUP BY ALL),
grid AS (
  SELECT meeting_key, session_key, driver_number, unnest(generate_series(m0, m1, INTERVAL 1 MINUTE)) AS minute
  FROM span WHERE m0 <= m1),
m AS (
  SELECT g.*, r.position, r.d,
         row_number() OVER (PARTITION BY g.meeting_key, g.session_key, g.driver_number, g.minute
                            ORDER BY r.d DESC, r.position ASC) AS rn
  FROM grid g JOIN r ON r.meeting_key = g.meeting_key AND r.session_key = g.session_key
                    AND r.driver_number = g.driver_number AND r.d <= g.minute)
SELECT meeting_key, session_key, driver_number, minute, position, d AS reading_date FROM m WHERE rn = 1
