-- Position changes between neighbouring dated records, in (date, position) order.
WITH p AS (
  SELECT meeting_key, session_key, driver_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         position
  FROM positions),
kept AS (SELECT * FROM p WHERE date IS NOT NULL AND position IS NOT NULL),
seq AS (
  SELECT *, lag(position) OVER (PARTITION BY meeting_key, session_key, driver_number
                                ORDER BY date, position) AS prev
  FROM kept)
SELECT meeting_key, session_key, driver_number,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> position) AS BIGINT) AS position_changes,
       CAST(count(*) AS BIGINT) AS records
FROM seq GROUP BY meeting_key, session_key, driver_number
