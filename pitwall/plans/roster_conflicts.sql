-- Numbers used by several people; people with several numbers or teams.
WITH d AS (
  SELECT session_key, driver_number, trim(full_name) AS person, trim(team_name) AS team FROM drivers),
number AS (
  SELECT 'number' AS kind, CAST(driver_number AS VARCHAR) AS subject,
         list_sort(list(DISTINCT person)) AS "values",
         CAST(count(DISTINCT session_key) AS BIGINT) AS sessions
  FROM d WHERE person IS NOT NULL AND driver_number IS NOT NULL
  GROUP BY driver_number HAVING count(DISTINCT person) >= 2),
person_number AS (
  SELECT 'person_number' AS kind, person AS subject,
         list_sort(list(DISTINCT CAST(driver_number AS VARCHAR))) AS "values",
         CAST(count(DISTINCT session_key) AS BIGINT) AS sessions
  FROM d WHERE person IS NOT NULL AND driver_number IS NOT NULL
  GROUP BY person HAVING count(DISTINCT driver_number) >= 2),
person_team AS (
  SELECT 'person_team' AS kind, person AS subject,
         list_sort(list(DISTINCT team)) AS "values",
         CAST(count(DISTINCT session_key) AS BIGINT) AS sessions
  FROM d WHERE person IS NOT NULL AND team IS NOT NULL
  GROUP BY person HAVING count(DISTINCT team) >= 2)
SELECT * FROM number UNION ALL SELECT * FROM person_number UNION ALL SELECT * FROM person_team
