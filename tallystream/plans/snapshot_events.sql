SELECT id, 'r' AS op, account_id, tx_id, amount_cents, event_seq, balance_after, created_at FROM ledger_prior
