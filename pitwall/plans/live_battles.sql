-- Battles: a close reading begins one unless another lies at most 30 seconds before it.
WITH r AS (
  SELECT meeting_key, session_key, driver_number, coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
         try_cast(regexp_replace(trim(interval), '^\+', '') AS DOUBLE) AS gap
  FROM intervals),
c AS (SELECT meeting_key, session_key, driver_number, date, min(gap) AS gap FROM r WHERE date IS NOT NULL AND gap <= 1.0 GROUP BY ALL),
b AS (
  SELECT *, coalesce(epoch_us(date) - epoch_us(lag(date) OVER car) > 30000000, TRUE) AS first
  FROM c WINDOW car AS (PARTITION BY meeting_key, session_key, driver_number ORDER BY date)),
n AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY meeting_key, session_key, driver_number ORDER BY date) AS battle FROM b)
SELECT meeting_key, session_key, driver_number, min(date) AS started, max(date) AS ended, count(*) AS readings, min(gap) AS closest
FROM n GROUP BY meeting_key, session_key, driver_number, battle
