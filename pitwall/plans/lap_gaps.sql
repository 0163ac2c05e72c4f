-- Each lap with the latest gap reading of its car at or before the lap's start.
WITH l AS (
  SELECT meeting_key, session_key, driver_number, lap_number,
         coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS t
  FROM (SELECT DISTINCT ON (meeting_key, session_key, driver_number, lap_number) * FROM laps)),
i AS (
  SELECT meeting_key, session_key, driver_number, gap_to_leader, "interval",
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS d
  FROM intervals),
m AS (
  SELECT l.meeting_key, l.session_key, l.driver_number, l.lap_number, i.d, i.gap_to_leader, i."interval",
         row_number() OVER (PARTITION BY l.meeting_key, l.session_key, l.driver_number, l.lap_number
                            ORDER BY i.d DESC NULLS LAST, i.gap_to_leader ASC NULLS LAST,
                                     i."interval" ASC NULLS LAST) AS rn
  FROM l LEFT JOIN i ON i.meeting_key = l.meeting_key AND i.session_key = l.session_key
                    AND i.driver_number = l.driver_number AND i.d IS NOT NULL AND i.d <= l.t),
v AS (
  SELECT *, CASE WHEN starts_with(trim(gap_to_leader), '+') THEN substr(trim(gap_to_leader), 2)
                 ELSE trim(gap_to_leader) END AS ug,
            CASE WHEN starts_with(trim("interval"), '+') THEN substr(trim("interval"), 2)
                 ELSE trim("interval") END AS ui
  FROM m WHERE rn = 1)
SELECT meeting_key, session_key, driver_number, lap_number, d AS reading_date, gap_to_leader AS gap_text,
       CASE WHEN regexp_matches(ug, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(ug AS DOUBLE) END AS gap_seconds,
       "interval" AS interval_text,
       CASE WHEN regexp_matches(ui, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(ui AS DOUBLE) END AS interval_seconds
FROM v
