WITH v AS (SELECT * FROM ({{valid_requests}}) WHERE reject_reason IS NULL),
     r AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, balance_cents FROM account_running)
SELECT v.request_id,
       CAST(coalesce(r.balance_cents, 0) + sum(v.amount_cents) OVER (
            PARTITION BY v.ak ORDER BY v.request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS balance_after
FROM v LEFT JOIN r USING (ak)
