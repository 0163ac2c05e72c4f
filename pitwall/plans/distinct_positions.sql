-- Different non-NULL positions held per entry.
SELECT meeting_key, session_key, driver_number, count(DISTINCT position) AS distinct_positions
FROM positions GROUP BY meeting_key, session_key, driver_number
