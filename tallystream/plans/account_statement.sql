SELECT id, event_seq, amount_cents, balance_after, created_at
FROM ledger_lines
WHERE account_id = 'acc-clearing-0001'
  AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
ORDER BY event_seq, id
