WITH p AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, account_id AS p_account,
                  last_event_seq AS projection_seq, balance_cents AS projection_balance FROM account_projection),
     r AS (SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, account_id AS r_account,
                  next_seq AS running_seq, balance_cents AS running_balance FROM account_running)
SELECT coalesce(r_account, p_account) AS account_id,
       CASE WHEN p_account IS NULL THEN 'missing'
            WHEN r_account IS NULL THEN 'orphan'
            WHEN projection_seq = running_seq AND projection_balance = running_balance THEN 'in_sync'
            WHEN projection_seq < running_seq THEN 'lagging'
            ELSE 'mismatched' END AS status,
       projection_seq, running_seq, projection_balance, running_balance
FROM r FULL JOIN p USING (ak)
