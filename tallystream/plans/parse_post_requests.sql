SELECT request_id, account_id, CASE WHEN reject_reason IS NULL THEN amount_cents END AS amount_cents, reject_reason FROM ({{valid_requests}})
