-- Every stints row with the details of its session and driver; car 40 is named by its lowest session's row.
WITH s AS (
  SELECT DISTINCT meeting_key, session_key, session_name, session_type, circuit_short_name, country_name, location,
         coalesce(try_strptime(date_start, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_start, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date_start,
         coalesce(try_strptime(date_end, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date_end, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date_end
  FROM sessions),
complete AS (
  SELECT * FROM drivers
  WHERE country_code IS NOT NULL AND first_name IS NOT NULL AND full_name IS NOT NULL AND headshot_url IS NOT NULL
    AND last_name IS NOT NULL AND name_acronym IS NOT NULL AND team_colour IS NOT NULL AND team_name IS NOT NULL
    AND broadcast_name IS NOT NULL),
roster AS (
  SELECT DISTINCT ON (broadcast_name) * FROM complete
  ORDER BY broadcast_name, session_key, driver_number, meeting_key, country_code, first_name, full_name, headshot_url,
           last_name, name_acronym, team_colour, team_name),
names AS (
  (SELECT DISTINCT ON (driver_number) driver_number, full_name, name_acronym, country_code, team_name
   FROM roster WHERE driver_number <> 40 OR 40 NOT IN (SELECT driver_number FROM drivers)
   ORDER BY driver_number, broadcast_name)
  UNION ALL
  (SELECT driver_number, full_name, name_acronym, country_code, team_name
   FROM drivers WHERE driver_number = 40 ORDER BY session_key LIMIT 1))
SELECT t.meeting_key, t.session_key, t.driver_number, stint_number, compound, lap_start, lap_end, tyre_age_at_start,
       lap_end - lap_start AS stint_duration, session_name, session_type, circuit_short_name, country_name, location,
       date_start, date_end, full_name, name_acronym, country_code, team_name
FROM stints t
LEFT JOIN s ON s.meeting_key = t.meeting_key AND s.session_key = t.session_key
LEFT JOIN names n ON n.driver_number = t.driver_number
