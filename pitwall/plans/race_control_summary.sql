-- Distinct messages per session and category: counts, flags shown, time span, longest text.
SELECT meeting_key, session_key, category, CAST(count(*) AS BIGINT) AS messages,
       coalesce(list_sort(list(DISTINCT flag) FILTER (WHERE flag IS NOT NULL)), []) AS flags,
       min(coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS first_message,
       max(coalesce(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC') AS last_message,
       CAST(max(length(message)) AS INTEGER) AS longest_message
FROM (SELECT DISTINCT * FROM race_control) GROUP BY meeting_key, session_key, category
