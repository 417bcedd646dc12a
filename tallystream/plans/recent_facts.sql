SELECT source, tx_id, account_id, amount_cents, event_seq, balance_after
FROM tx_facts ORDER BY ingested_at DESC NULLS LAST, tx_id ASC NULLS LAST, source ASC NULLS LAST LIMIT 5
