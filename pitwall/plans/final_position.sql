-- Latest-dated position row per entry; NULL dates last, ties to the lowest position.
WITH p AS (
  SELECT meeting_key, session_key, driver_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         position
  FROM positions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                               ORDER BY date DESC NULLS LAST, position ASC NULLS LAST) AS rn
  FROM p)
SELECT meeting_key, session_key, driver_number, date, position FROM ranked WHERE rn = 1
