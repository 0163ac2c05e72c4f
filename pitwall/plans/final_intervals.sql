-- Last recorded gap to the leader per entry, as seconds or laps behind.
WITH i AS (
  SELECT meeting_key, session_key, driver_number, gap_to_leader,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM intervals),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                                 ORDER BY d DESC NULLS LAST, gap_to_leader ASC NULLS LAST) AS rn
    FROM i) WHERE rn = 1),
v AS (
  SELECT *, CASE WHEN starts_with(trim(gap_to_leader), '+') THEN substr(trim(gap_to_leader), 2)
                 ELSE trim(gap_to_leader) END AS u
  FROM last)
SELECT meeting_key, session_key, driver_number, d AS date, gap_to_leader AS gap_text,
       CASE WHEN regexp_matches(u, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(u AS DOUBLE) END AS gap_seconds,
       CASE WHEN regexp_matches(upper(trim(gap_to_leader)), '^\+[0-9]+ LAPS?$')
              THEN TRY_CAST(regexp_extract(upper(trim(gap_to_leader)), '^\+([0-9]+) LAPS?$', 1) AS INTEGER)
            WHEN regexp_matches(u, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 0 END AS laps_behind
FROM v
