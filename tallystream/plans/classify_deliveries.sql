WITH d AS ({{deliveries}}),
done AS (SELECT DISTINCT lower(strip_accents(rtrim(tx_id, ' '))) AS tk FROM processed_ids WHERE tx_id IS NOT NULL),
m AS (
  SELECT d.*, (d.tk IN (SELECT tk FROM done)
               OR row_number() OVER (PARTITION BY d.tk ORDER BY "partition", "offset", topic) > 1) AS dup
  FROM d
),
stored AS (
  SELECT lower(strip_accents(rtrim(account_id, ' '))) AS ak, max(last_event_seq) AS seq
  FROM account_projection GROUP BY 1
),
k AS (
  SELECT m.*, greatest(stored.seq, max(event_seq) OVER (
           PARTITION BY m.ak ORDER BY "partition", "offset", topic
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS prior
  FROM m LEFT JOIN stored USING (ak)
  WHERE NOT m.dup
)
SELECT topic, "partition", "offset", tx_id, account_id, event_seq, 'duplicate' AS outcome FROM m WHERE dup
UNION ALL
SELECT topic, "partition", "offset", tx_id, account_id, event_seq,
       CASE WHEN prior IS NULL THEN 'inserted' WHEN prior >= event_seq THEN 'stale' ELSE 'updated' END
FROM k
