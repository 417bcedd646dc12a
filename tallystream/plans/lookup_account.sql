SELECT account_id, balance_cents, last_event_seq, last_tx_id, updated_at
FROM account_projection
WHERE lower(strip_accents(rtrim(account_id, ' '))) = lower(strip_accents(rtrim('ACC-CLEARING-0001 ', ' ')))
