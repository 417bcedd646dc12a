WITH l AS (
  SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak,
         arg_max(account_id, (event_seq, id)) AS l_account,
         arg_max(event_seq, (event_seq, id)) AS ledger_seq,
         arg_max(balance_after, (event_seq, id)) AS ledger_balance
  FROM ledger_lines GROUP BY 1
), p AS (
  SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, account_id AS p_account,
         last_event_seq AS projection_seq, balance_cents AS projection_balance
  FROM account_projection
)
SELECT coalesce(p_account, l_account) AS account_id,
       CASE WHEN p_account IS NULL THEN 'missing'
            WHEN l_account IS NULL THEN 'orphan'
            WHEN projection_seq < ledger_seq THEN 'behind'
            WHEN projection_seq > ledger_seq THEN 'ahead'
            WHEN projection_balance = ledger_balance THEN 'in_sync'
            ELSE 'differs' END AS status,
       projection_seq, ledger_seq, projection_balance, ledger_balance,
       ledger_seq - projection_seq AS lag
FROM l FULL JOIN p USING (ak)
