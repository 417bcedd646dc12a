SELECT tx_id, min(t) FILTER (place = 1) AS committed_at, min(t) FILTER (place = 2) AS captured_at,
       min(t) FILTER (place = 3) AS ingested_at, min(t) FILTER (place = 4) AS applied_at,
       CASE WHEN NOT bool_or(place = 1) THEN 'ledger' WHEN NOT bool_or(place = 2) THEN 'topic'
            WHEN NOT bool_or(place = 3) THEN 'facts' WHEN NOT bool_or(place = 4) THEN 'projection' END AS missing_at
FROM (
  SELECT tx_id, created_at AS t, 1 AS place FROM ledger_lines
  UNION ALL
  SELECT CASE WHEN json_type(a, '$.tx_id') = 'VARCHAR' THEN json_extract_string(a, '$.tx_id') END, "timestamp", 2
  FROM ({{decoded_records}}) WHERE readable AND op IN ('c', 'r') AND has_after
  UNION ALL
  SELECT tx_id, ingested_at, 3 FROM tx_facts
  UNION ALL
  SELECT tx_id, applied_at, 4 FROM processed_ids
)
WHERE tx_id <> ''
GROUP BY tx_id
