WITH d AS ({{deliveries}}),
m AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.tk ORDER BY "partition", "offset", topic) > 1 AS dup FROM d
),
k AS (
  SELECT m.*, max(event_seq) OVER (
           PARTITION BY m.ak ORDER BY "partition", "offset", topic
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM m WHERE NOT m.dup
),
labelled AS (
  SELECT ak, account_id, "partition", "offset", topic, 'duplicate' AS outcome FROM m WHERE dup
  UNION ALL
  SELECT ak, account_id, "partition", "offset", topic,
         CASE WHEN prior IS NULL THEN 'inserted' WHEN prior >= event_seq THEN 'stale' ELSE 'updated' END
  FROM k
)
SELECT arg_min(account_id, ("partition", "offset", topic)) AS account_id,
       count(*) AS deliveries,
       count(*) FILTER (WHERE outcome = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE outcome = 'stale') AS stale,
       count(*) FILTER (WHERE outcome IN ('inserted', 'updated')) AS applied
FROM labelled GROUP BY ak
