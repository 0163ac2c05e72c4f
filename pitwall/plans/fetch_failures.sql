-- Every failed request with its reason.
SELECT request_id, dataset, session_key, status, requested_at AT TIME ZONE 'UTC' AS requested_at, reason
FROM (
  SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                 WHEN status <> 200 THEN 'http_error'
                 WHEN body IS NULL OR length(body) = 0 THEN 'empty_body'
                 WHEN regexp_matches(body, '^\s*$') THEN 'unreadable' END AS reason
  FROM api_payloads)
WHERE reason IS NOT NULL
