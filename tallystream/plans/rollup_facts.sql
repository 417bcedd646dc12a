SELECT source, day, CAST(CASE grouping(source, day) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS facts, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM tx_facts)
GROUP BY ROLLUP (source, day)
