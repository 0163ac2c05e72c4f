-- One complete drivers row per broadcast name: lowest session, then car number.
WITH complete AS (
  SELECT * FROM drivers
  WHERE session_key IS NOT NULL AND meeting_key IS NOT NULL AND driver_number IS NOT NULL
    AND broadcast_name IS NOT NULL AND country_code IS NOT NULL AND first_name IS NOT NULL
    AND full_name IS NOT NULL AND headshot_url IS NOT NULL AND last_name IS NOT NULL
    AND name_acronym IS NOT NULL AND team_colour IS NOT NULL AND team_name IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY broadcast_name
                               ORDER BY session_key, driver_number, meeting_key, country_code,
                                        first_name, full_name, headshot_url, last_name,
                                        name_acronym, team_colour, team_name) AS rn
  FROM complete)
SELECT broadcast_name, country_code, driver_number, first_name, full_name, headshot_url,
       last_name, name_acronym, team_name
FROM ranked WHERE rn = 1
