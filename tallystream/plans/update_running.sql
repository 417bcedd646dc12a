WITH v AS (SELECT * FROM ({{valid_requests}}) WHERE reject_reason IS NULL),
     b AS (SELECT ak, sum(amount_cents) AS amt, count(*) AS n, arg_min(account_id, request_id) AS spelling FROM v GROUP BY ak),
     r AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, * FROM account_running)
SELECT coalesce(r.account_id, b.spelling) AS account_id,
       CAST(coalesce(r.balance_cents, 0) + coalesce(b.amt, 0) AS BIGINT) AS balance_cents,
       CAST(coalesce(r.next_seq, 0) + coalesce(b.n, 0) AS BIGINT) AS next_seq
FROM r FULL JOIN b USING (ak)
