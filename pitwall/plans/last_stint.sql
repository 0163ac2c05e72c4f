-- Highest-numbered stint per entry with its length in laps.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number
                               ORDER BY stint_number DESC NULLS LAST, lap_end DESC NULLS LAST,
                                        lap_start DESC NULLS LAST, compound ASC NULLS LAST,
                                        tyre_age_at_start ASC NULLS LAST) AS rn
  FROM stints)
SELECT meeting_key, session_key, driver_number, stint_number, compound, lap_start, lap_end,
       tyre_age_at_start, CAST(lap_end - lap_start AS INTEGER) AS stint_duration
FROM ranked WHERE rn = 1
