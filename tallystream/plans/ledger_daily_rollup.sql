SELECT account_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS lines,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE amount_cents > 0), 0) AS BIGINT) AS credits,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE amount_cents < 0), 0) AS BIGINT) AS debits,
       arg_max(balance_after, (event_seq, id)) AS closing_balance
FROM ledger_lines GROUP BY ALL
