SELECT request_id, previous_request_id, account_id, amount_cents
FROM (
  SELECT p.*, r.received_at,
         lag(p.request_id) OVER w AS previous_request_id,
         lag(r.received_at) OVER w AS previous_received_at
  FROM ({{valid_requests}}) p
  JOIN (SELECT DISTINCT ON (request_id) * FROM post_requests) r USING (request_id)
  WHERE reject_reason IS NULL
  WINDOW w AS (PARTITION BY r.body ORDER BY r.received_at, p.request_id)
)
WHERE received_at - previous_received_at <= INTERVAL 60 SECONDS
