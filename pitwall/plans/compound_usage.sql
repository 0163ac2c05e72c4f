-- Stints, cars, laps covered and open stints per session and compound.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number, stint_number
                                 ORDER BY lap_end DESC NULLS LAST, lap_start DESC NULLS LAST,
                                          compound ASC NULLS LAST, tyre_age_at_start ASC NULLS LAST) AS rn
    FROM stints) WHERE rn = 1)
SELECT meeting_key, session_key, compound, CAST(count(*) AS BIGINT) AS stints,
       CAST(count(DISTINCT driver_number) AS BIGINT) AS cars,
       CAST(coalesce(sum(lap_end - lap_start + 1), 0) AS BIGINT) AS laps,
       CAST(count(*) FILTER (WHERE lap_end IS NULL) AS BIGINT) AS open_stints
FROM s GROUP BY meeting_key, session_key, compound
