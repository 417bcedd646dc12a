WITH l AS (
  SELECT id, account_id, event_seq, amount_cents, balance_after,
         lag(event_seq) OVER w AS prev_seq, lag(balance_after) OVER w AS prev_bal
  FROM ledger_lines WINDOW w AS (PARTITION BY account_id ORDER BY event_seq, id)
)
SELECT id, account_id, event_seq, 'gap' AS issue FROM l
WHERE (prev_seq IS NULL AND event_seq <> 1) OR (prev_seq IS NOT NULL AND event_seq > prev_seq + 1)
UNION ALL
SELECT id, account_id, event_seq, 'repeat' FROM l WHERE prev_seq IS NOT NULL AND event_seq = prev_seq
UNION ALL
SELECT id, account_id, event_seq, 'balance_break' FROM l
WHERE (prev_seq IS NOT NULL AND balance_after IS DISTINCT FROM prev_bal + amount_cents)
   OR (prev_seq IS NULL AND event_seq = 1 AND balance_after IS DISTINCT FROM amount_cents)
