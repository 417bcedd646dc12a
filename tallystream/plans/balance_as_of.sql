SELECT account_id, arg_max(balance_after, (event_seq, id)) AS balance_cents,
       max(event_seq) AS event_seq, arg_max(id, (event_seq, id)) AS line_id
FROM ledger_lines WHERE created_at <= TIMESTAMPTZ '2026-02-14 00:00:00+00'
GROUP BY account_id
