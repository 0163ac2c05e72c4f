-- Rows, repeated rows, missing and unreadable times, and rows of unlisted sessions per table.
WITH listed AS (SELECT DISTINCT session_key FROM sessions)
SELECT 'drivers' AS table_name, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS BIGINT) AS repeated_rows,
       CAST(0 AS BIGINT) AS null_times, CAST(0 AS BIGINT) AS bad_times,
       CAST(count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed)) AS BIGINT) AS orphan_rows
FROM drivers
UNION ALL
SELECT 'stints', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stints)), 0, 0,
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM stints
UNION ALL
SELECT 'positions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM positions)),
       count(*) FILTER (WHERE date IS NULL OR date = ''),
       count(*) FILTER (WHERE date <> '' AND coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM positions
UNION ALL
SELECT 'laps', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM laps)),
       count(*) FILTER (WHERE date_start IS NULL OR date_start = ''),
       count(*) FILTER (WHERE date_start <> '' AND coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM laps
UNION ALL
SELECT 'pit', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit)),
       count(*) FILTER (WHERE date IS NULL OR date = ''),
       count(*) FILTER (WHERE date <> '' AND coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM pit
UNION ALL
SELECT 'race_control', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM race_control)),
       count(*) FILTER (WHERE date IS NULL OR date = ''),
       count(*) FILTER (WHERE date <> '' AND coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM race_control
UNION ALL
SELECT 'weather', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather)),
       count(*) FILTER (WHERE date IS NULL OR date = ''),
       count(*) FILTER (WHERE date <> '' AND coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM weather
UNION ALL
SELECT 'intervals', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intervals)),
       count(*) FILTER (WHERE date IS NULL OR date = ''),
       count(*) FILTER (WHERE date <> '' AND coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM intervals
UNION ALL
SELECT 'locations', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)),
       count(*) FILTER (WHERE date IS NULL OR date = ''),
       count(*) FILTER (WHERE date <> '' AND coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) IS NULL),
       count(*) FILTER (WHERE session_key IS NULL OR session_key NOT IN (SELECT session_key FROM listed))
FROM locations
