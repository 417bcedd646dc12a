SELECT source, tx_id, account_id, amount_cents, event_seq, balance_after, ingested_at FROM tx_facts
