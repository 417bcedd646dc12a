WITH v AS (SELECT * FROM ({{valid_requests}}) WHERE reject_reason IS NULL),
     r AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak FROM account_running)
SELECT account_id, balance_cents, next_seq FROM account_running
UNION ALL
SELECT arg_min(account_id, request_id), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM v WHERE ak NOT IN (SELECT ak FROM r) GROUP BY ak
