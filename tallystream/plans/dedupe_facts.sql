SELECT source, tx_id, account_id, amount_cents, event_seq, balance_after, ingested_at
FROM tx_facts WHERE coalesce(tx_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ingested_at, source,
                           event_seq ASC NULLS LAST, amount_cents ASC NULLS LAST) = 1
