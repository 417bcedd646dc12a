WITH d AS ({{deliveries}})
SELECT topic, "partition", "offset", tx_id, account_id FROM d
WHERE tk NOT IN (SELECT lower(strip_accents(rtrim(tx_id, ' '))) FROM processed_ids WHERE tx_id IS NOT NULL)
