-- Position records with the date text read as a UTC instant; repeats kept.
SELECT meeting_key, session_key, driver_number,
       coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS date,
       position
FROM positions
