-- Readings within one second of the car ahead, over distinct interval rows.
WITH i AS (
  SELECT *, CASE WHEN starts_with(trim("interval"), '+') THEN substr(trim("interval"), 2)
                 ELSE trim("interval") END AS u
  FROM (SELECT DISTINCT * FROM intervals)),
v AS (
  SELECT *, CASE WHEN regexp_matches(u, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(u AS DOUBLE) END AS val
  FROM i)
SELECT meeting_key, session_key, driver_number, CAST(count(val) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE val <= 1.0) AS BIGINT) AS close,
       CASE WHEN count(val) > 0 THEN count(*) FILTER (WHERE val <= 1.0) / count(val) END AS close_share,
       min(val) AS min_interval
FROM v GROUP BY meeting_key, session_key, driver_number
