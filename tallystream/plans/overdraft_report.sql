SELECT account_id,
       arg_min(created_at, (event_seq, id)) FILTER (WHERE balance_after < 0) AS first_negative_at,
       min(balance_after) AS min_balance,
       count(*) FILTER (WHERE balance_after < 0) AS negative_lines
FROM ledger_lines GROUP BY account_id HAVING count(*) FILTER (WHERE balance_after < 0) > 0
