WITH v AS (SELECT * FROM ({{valid_requests}}) WHERE reject_reason IS NULL),
     r AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, balance_cents, next_seq FROM account_running),
     h AS (SELECT v.*, sha256('post-request:' || CAST(v.request_id AS VARCHAR)) AS hx,
                  coalesce(r.next_seq, 0) + row_number() OVER w AS event_seq,
                  CAST(coalesce(r.balance_cents, 0) + sum(v.amount_cents) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_after_cents
           FROM v LEFT JOIN r USING (ak)
           WINDOW w AS (PARTITION BY v.ak ORDER BY v.request_id))
SELECT request_id,
       substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-' || substr(hx, 13, 4) || '-' || substr(hx, 17, 4) || '-' || substr(hx, 21, 12) AS tx_id,
       account_id, event_seq, balance_after_cents
FROM h
