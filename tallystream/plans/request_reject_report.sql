SELECT coalesce(reject_reason, 'valid') AS outcome, count(*) AS requests
FROM ({{valid_requests}})
GROUP BY 1
