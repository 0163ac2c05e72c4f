-- Periods with one car number and team: a row begins one unless the driver's row just before it has the same.
WITH s AS (
  SELECT DISTINCT session_key, coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date
  FROM sessions),
d AS (
  SELECT DISTINCT trim(full_name) AS full_name, driver_number, trim(team_name) AS team_name, session_key, date
  FROM drivers JOIN s USING (session_key) WHERE date IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY date, session_key, driver_number) AS n FROM d),
b AS (
  SELECT * FROM n WHERE NOT EXISTS (
    SELECT 1 FROM n p WHERE p.full_name IS NOT DISTINCT FROM n.full_name AND p.n = n.n - 1
      AND p.driver_number = n.driver_number AND p.team_name IS NOT DISTINCT FROM n.team_name)),
p AS (
  SELECT *, (SELECT min(o.n) FROM b o WHERE o.full_name IS NOT DISTINCT FROM b.full_name AND o.n > b.n) AS next FROM b)
SELECT full_name, driver_number, team_name, session_key AS first_session, date AS valid_from,
       (SELECT o.date FROM b o WHERE o.full_name IS NOT DISTINCT FROM p.full_name AND o.n = p.next) AS valid_to,
       (SELECT count(DISTINCT o.session_key) FROM n o WHERE o.full_name IS NOT DISTINCT FROM p.full_name
          AND o.n >= p.n AND (p.next IS NULL OR o.n < p.next)) AS sessions
FROM p
