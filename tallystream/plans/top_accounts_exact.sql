SELECT CAST(row_number() OVER (ORDER BY facts DESC, account_id) AS INTEGER) AS rank, account_id, facts
FROM (SELECT account_id, count(*) AS facts FROM tx_facts WHERE coalesce(account_id, '') <> '' GROUP BY account_id)
ORDER BY facts DESC, account_id LIMIT 10
