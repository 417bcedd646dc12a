SELECT topic, "partition", "offset", op, has_after,
       CASE WHEN json_type(a, '$.tx_id') = 'VARCHAR' THEN json_extract_string(a, '$.tx_id') END AS tx_id,
       CASE WHEN json_type(a, '$.account_id') = 'VARCHAR' THEN json_extract_string(a, '$.account_id') END AS account_id,
       CASE WHEN json_type(a, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(a, '$.amount_cents') AS BIGINT)
            WHEN json_type(a, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(a, '$.amount_cents'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(a, '$.amount_cents') AS BIGINT) END AS amount_cents,
       CASE WHEN json_type(a, '$.event_seq') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(a, '$.event_seq') AS BIGINT)
            WHEN json_type(a, '$.event_seq') = 'VARCHAR' AND regexp_full_match(json_extract_string(a, '$.event_seq'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(a, '$.event_seq') AS BIGINT) END AS event_seq,
       CASE WHEN json_type(a, '$.balance_after') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(a, '$.balance_after') AS BIGINT)
            WHEN json_type(a, '$.balance_after') = 'VARCHAR' AND regexp_full_match(json_extract_string(a, '$.balance_after'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(a, '$.balance_after') AS BIGINT) END AS balance_after
FROM ({{decoded_records}})
WHERE readable
