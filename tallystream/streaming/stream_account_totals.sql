SELECT account_id, count(*) AS facts, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM tx_facts WHERE coalesce(account_id, '') <> ''
GROUP BY account_id
