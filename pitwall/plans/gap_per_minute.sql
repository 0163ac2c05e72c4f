-- Gap to the leader in effect at each whole UTC minute of an entry's span.
WITH i AS (
  SELECT meeting_key, session_key, driver_number, gap_to_leader,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM intervals),
r AS (SELECT * FROM i WHERE d IS NOT NULL),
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
  SELECT g.*, r.gap_to_leader, r.d,
         row_number() OVER (PARTITION BY g.meeting_key, g.session_key, g.driver_number, g.minute
                            ORDER BY r.d DESC, r.gap_to_leader ASC NULLS LAST) AS rn
  FROM grid g JOIN r ON r.meeting_key = g.meeting_key AND r.session_key = g.session_key
                    AND r.driver_number = g.driver_number AND r.d <= g.minute),
v AS (
  SELECT *, CASE WHEN starts_with(trim(gap_to_leader), '+') THEN substr(trim(gap_to_leader), 2)
                 ELSE trim(gap_to_leader) END AS u
  FROM m WHERE rn = 1)
SELECT meeting_key, session_key, driver_number, minute, gap_to_leader AS gap_text,
       CASE WHEN regexp_matches(u, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(u AS DOUBLE) END AS gap_seconds,
       d AS reading_date
FROM v
