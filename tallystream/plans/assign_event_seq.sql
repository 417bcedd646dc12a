WITH v AS (SELECT * FROM ({{valid_requests}}) WHERE reject_reason IS NULL),
     r AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, next_seq FROM account_running)
SELECT v.request_id, v.account_id,
       coalesce(r.next_seq, 0) + row_number() OVER (PARTITION BY v.ak ORDER BY v.request_id) AS event_seq
FROM v LEFT JOIN r USING (ak)
