SELECT tx_id, count(*) AS copies, count(DISTINCT source) AS sources
FROM tx_facts WHERE coalesce(tx_id, '') <> ''
GROUP BY tx_id HAVING count(*) > 1
