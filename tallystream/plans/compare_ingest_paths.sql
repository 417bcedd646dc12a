SELECT tx_id, count(DISTINCT source) AS sources,
       count(DISTINCT (account_id, amount_cents, event_seq, balance_after)) = 1 AS agree
FROM tx_facts WHERE coalesce(tx_id, '') <> ''
GROUP BY tx_id HAVING count(DISTINCT source) >= 2
