WITH t AS (SELECT source, count(*) AS rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
           FROM tx_facts GROUP BY source),
     p AS (SELECT DISTINCT source, tx_id FROM tx_facts WHERE coalesce(tx_id, '') <> ''),
     m AS (SELECT source, count(*) AS distinct_tx,
                  count(*) FILTER (WHERE tx_id IN (SELECT tx_id FROM ledger_lines)) AS ledger_tx
           FROM p GROUP BY source)
SELECT t.source, rows, coalesce(distinct_tx, 0) AS distinct_tx, coalesce(ledger_tx, 0) AS ledger_tx,
       first_ingested_at, last_ingested_at
FROM t LEFT JOIN m USING (source)
