-- Compounds in stint order, stints, stops and distinct compounds per entry.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key, driver_number, stint_number
                                 ORDER BY lap_end DESC NULLS LAST, lap_start DESC NULLS LAST,
                                          compound ASC NULLS LAST, tyre_age_at_start ASC NULLS LAST) AS rn
    FROM stints) WHERE rn = 1)
SELECT meeting_key, session_key, driver_number,
       list(compound ORDER BY stint_number) AS compounds,
       CAST(count(*) AS BIGINT) AS stints, CAST(count(*) - 1 AS BIGINT) AS pit_stops,
       CAST(count(DISTINCT compound) AS BIGINT) AS distinct_compounds
FROM s GROUP BY meeting_key, session_key, driver_number
