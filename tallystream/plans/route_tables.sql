SELECT topic AS source_topic, "partition", "offset",
       'ledger.' || json_extract_string(src, '$.db') || '.' || json_extract_string(src, '$.table') AS topic
FROM ({{decoded_records}})
WHERE readable AND json_type(src, '$.db') = 'VARCHAR' AND json_type(src, '$.table') = 'VARCHAR'
  AND json_extract_string(src, '$.db') || '.' || json_extract_string(src, '$.table') IN ('ledger_db.ledger_transaction')
