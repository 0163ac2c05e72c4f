-- Pit visits per entry over distinct pit rows.
SELECT meeting_key, session_key, driver_number, CAST(count(*) AS BIGINT) AS pit_stops,
       CAST(count(pit_duration) AS BIGINT) AS timed_stops, sum(pit_duration) AS total_pit_duration,
       min(pit_duration) AS shortest_pit_duration, CAST(min(lap_number) AS INTEGER) AS first_stop_lap
FROM (SELECT DISTINCT * FROM pit) GROUP BY meeting_key, session_key, driver_number
