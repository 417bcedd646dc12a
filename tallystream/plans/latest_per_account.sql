WITH d AS ({{deliveries}}),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY tk ORDER BY "partition", "offset", topic) = 1)
SELECT topic, "partition", "offset", account_id, tx_id, event_seq, balance_after
FROM f QUALIFY row_number() OVER (PARTITION BY ak ORDER BY event_seq DESC, "partition", "offset", topic) = 1
