SELECT account_id, event_seq, balance_after AS balance_cents, tx_id
FROM tx_facts
WHERE coalesce(account_id, '') <> '' AND event_seq IS NOT NULL AND balance_after IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, ingested_at DESC, tx_id ASC NULLS FIRST) = 1
