WITH d AS ({{deliveries}})
SELECT topic, "partition", "offset", tx_id, account_id, event_seq, balance_after
FROM d QUALIFY row_number() OVER (PARTITION BY tk ORDER BY "partition", "offset", topic) = 1
