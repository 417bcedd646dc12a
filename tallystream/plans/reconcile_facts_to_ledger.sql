WITH f AS (SELECT * FROM tx_facts WHERE coalesce(tx_id, '') <> ''),
     l AS (SELECT DISTINCT ON (tx_id) * FROM ledger_lines ORDER BY tx_id, id),
     s AS (
       SELECT f.tx_id, count(*) AS copies,
              bool_and(coalesce(f.account_id = l.account_id AND f.amount_cents = l.amount_cents
                                AND f.event_seq = l.event_seq AND f.balance_after = l.balance_after, false)) AS all_equal
       FROM f LEFT JOIN l USING (tx_id) GROUP BY f.tx_id
     )
SELECT coalesce(s.tx_id, l.tx_id) AS tx_id,
       CASE WHEN s.tx_id IS NULL THEN 'missing' WHEN l.tx_id IS NULL THEN 'unknown'
            WHEN all_equal THEN 'match' ELSE 'differs' END AS status,
       coalesce(copies, 0) AS copies
FROM s FULL JOIN (SELECT tx_id FROM l WHERE coalesce(tx_id, '') <> '') l USING (tx_id)
