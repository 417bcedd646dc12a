SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.id IS NOT NULL THEN struct_pack(account_id := o.account_id, tx_id := o.tx_id,
            amount_cents := o.amount_cents, event_seq := o.event_seq, balance_after := o.balance_after,
            created_at := o.created_at) END AS before,
       CASE WHEN n.id IS NOT NULL THEN struct_pack(account_id := n.account_id, tx_id := n.tx_id,
            amount_cents := n.amount_cents, event_seq := n.event_seq, balance_after := n.balance_after,
            created_at := n.created_at) END AS after
FROM ledger_prior o FULL JOIN ledger_lines n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR (o.account_id, o.tx_id, o.amount_cents, o.event_seq, o.balance_after, o.created_at)
      IS DISTINCT FROM (n.account_id, n.tx_id, n.amount_cents, n.event_seq, n.balance_after, n.created_at)
