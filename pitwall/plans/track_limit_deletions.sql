-- Track-limit lap deletions per session and car number read from the message text.
WITH d AS (
  SELECT meeting_key, session_key, upper(message) AS msg FROM (SELECT DISTINCT * FROM race_control)
  WHERE contains(upper(message), 'DELETED') AND contains(upper(message), 'TRACK LIMITS')
    AND regexp_matches(upper(message), '^CAR [0-9]+')),
c AS (SELECT *, CAST(regexp_extract(msg, '^CAR ([0-9]+)', 1) AS INTEGER) AS car_number FROM d),
t AS (
  SELECT meeting_key, session_key, car_number, CAST(unnest(regexp_extract_all(msg, 'TURN ([0-9]+)', 1)) AS INTEGER) AS turn
  FROM c)
SELECT c.meeting_key, c.session_key, c.car_number, CAST(count(*) AS BIGINT) AS deletions,
       coalesce((SELECT list_sort(list(DISTINCT turn)) FROM t
                 WHERE t.meeting_key = c.meeting_key AND t.session_key = c.session_key
                   AND t.car_number = c.car_number), []) AS turns
FROM c GROUP BY c.meeting_key, c.session_key, c.car_number
