-- Per session and team: best lap, the car that set it, cars with timed laps, mean of car bests.
WITH team AS (
  SELECT DISTINCT session_key, driver_number, trim(team_name) AS team_name
  FROM drivers WHERE team_name IS NOT NULL),
car AS (
  SELECT meeting_key, session_key, driver_number, min(lap_duration) AS car_best
  FROM laps WHERE lap_duration IS NOT NULL GROUP BY ALL),
j AS (SELECT c.*, t.team_name FROM car c JOIN team t USING (session_key, driver_number))
SELECT meeting_key, session_key, team_name, min(car_best) AS best_lap,
       arg_min(driver_number, (car_best, driver_number)) AS best_driver_number,
       CAST(count(DISTINCT driver_number) AS BIGINT) AS cars, avg(car_best) AS mean_best
FROM j GROUP BY meeting_key, session_key, team_name
