WITH g AS (
  SELECT account_id, count(*) AS lines,
         arg_max(event_seq, (event_seq, id)) AS ledger_seq, arg_max(balance_after, (event_seq, id)) AS ledger_balance
  FROM ledger_lines GROUP BY account_id
)
SELECT coalesce(g.account_id, r.account_id) AS account_id, lines, ledger_seq, ledger_balance,
       r.next_seq AS running_seq, r.balance_cents AS running_balance,
       CASE WHEN r.account_id IS NULL THEN 'no_running'
            WHEN g.account_id IS NULL THEN 'no_lines'
            WHEN r.next_seq = ledger_seq AND r.balance_cents = ledger_balance THEN 'in_sync'
            ELSE 'differs' END AS status
FROM g FULL JOIN account_running r USING (account_id)
