-- Rows, distinct samples, re-sent rows, time span and longest gap per entry.
WITH base AS (
  SELECT meeting_key, session_key, driver_number, count(*) AS n_rows,
         min(coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS first_sample,
         max(coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS last_sample
  FROM locations GROUP BY ALL),
dist AS (
  SELECT meeting_key, session_key, driver_number, count(*) AS samples
  FROM (SELECT DISTINCT meeting_key, session_key, driver_number, date, x, y, z FROM locations) GROUP BY ALL),
dates AS (
  SELECT DISTINCT meeting_key, session_key, driver_number,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM locations),
gaps AS (
  SELECT meeting_key, session_key, driver_number,
         max(epoch_us(d) - epoch_us(pd)) / 1e6 AS longest_gap_s
  FROM (SELECT *, lag(d) OVER (PARTITION BY meeting_key, session_key, driver_number ORDER BY d) AS pd
        FROM dates WHERE d IS NOT NULL)
  GROUP BY ALL)
SELECT b.meeting_key, b.session_key, b.driver_number, CAST(b.n_rows AS BIGINT) AS "rows",
       CAST(s.samples AS BIGINT) AS samples, CAST(b.n_rows - s.samples AS BIGINT) AS resent,
       b.first_sample, b.last_sample, g.longest_gap_s
FROM base b JOIN dist s USING (meeting_key, session_key, driver_number)
LEFT JOIN gaps g USING (meeting_key, session_key, driver_number)
