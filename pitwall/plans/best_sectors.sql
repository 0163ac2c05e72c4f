-- Best time per sector, the ideal lap they add up to, and the best lap, per entry.
SELECT meeting_key, session_key, driver_number,
       min(duration_sector_1) AS best_sector_1, min(duration_sector_2) AS best_sector_2,
       min(duration_sector_3) AS best_sector_3,
       min(duration_sector_1) + min(duration_sector_2) + min(duration_sector_3) AS ideal_lap,
       min(lap_duration) AS best_lap
FROM laps GROUP BY meeting_key, session_key, driver_number
