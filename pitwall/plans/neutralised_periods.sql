-- SC and VSC periods: each start with the earliest later end of the same kind and session.
WITH rc AS (
  SELECT meeting_key, session_key, upper(message) AS msg,
         coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS t
  FROM (SELECT DISTINCT * FROM race_control)),
r AS (SELECT * FROM rc WHERE t IS NOT NULL),
starts AS (
  SELECT meeting_key, session_key, t AS started,
         CASE WHEN contains(msg, 'VIRTUAL SAFETY CAR DEPLOYED') THEN 'VSC'
              WHEN contains(msg, 'SAFETY CAR DEPLOYED') THEN 'SC' END AS kind
  FROM r),
ends AS (
  SELECT meeting_key, session_key, t AS ended, 'VSC' AS kind FROM r
  WHERE contains(msg, 'VIRTUAL SAFETY CAR ENDING')
  UNION ALL
  SELECT meeting_key, session_key, t AS ended, 'SC' AS kind FROM r
  WHERE contains(msg, 'SAFETY CAR IN THIS LAP') AND NOT contains(msg, 'VIRTUAL'))
SELECT s.meeting_key, s.session_key, s.kind, s.started,
       (SELECT min(e.ended) FROM ends e WHERE e.meeting_key = s.meeting_key AND e.session_key = s.session_key
          AND e.kind = s.kind AND e.ended > s.started) AS ended,
       epoch_us((SELECT min(e.ended) FROM ends e WHERE e.meeting_key = s.meeting_key
          AND e.session_key = s.session_key AND e.kind = s.kind AND e.ended > s.started))
         / 1e6 - epoch_us(s.started) / 1e6 AS seconds
FROM starts s WHERE s.kind IS NOT NULL
