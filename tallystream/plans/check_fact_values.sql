SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(tx_id, '') = '') AS tx_missing,
       count(*) FILTER (WHERE coalesce(account_id, '') = '') AS account_missing,
       count(*) FILTER (WHERE amount_cents IS NULL OR event_seq IS NULL OR balance_after IS NULL) AS null_numbers,
       count(*) FILTER (WHERE amount_cents = 0 AND event_seq = 0 AND balance_after = 0) AS zero_rows
FROM tx_facts GROUP BY source
