WITH d AS (
  SELECT tombstone, readable, op, has_after,
         CASE WHEN json_type(a, '$.tx_id') = 'VARCHAR' THEN json_extract_string(a, '$.tx_id') END AS tx_id,
         CASE WHEN json_type(a, '$.account_id') = 'VARCHAR' THEN json_extract_string(a, '$.account_id') END AS account_id,
         list_bool_and([
           (json_type(a, '$.' || f) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(a, '$.' || f) AS BIGINT) IS NOT NULL)
           OR (json_type(a, '$.' || f) = 'VARCHAR'
               AND regexp_full_match(json_extract_string(a, '$.' || f), '[+-]?[0-9]+')
               AND TRY_CAST(json_extract_string(a, '$.' || f) AS BIGINT) IS NOT NULL)
           FOR f IN ['amount_cents', 'event_seq', 'balance_after']]) AS numbers_ok
  FROM ({{decoded_records}})
)
SELECT CASE WHEN tombstone THEN 'tombstone'
            WHEN NOT readable THEN 'unreadable'
            WHEN op IS NULL THEN 'no_op'
            WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'other_op'
            WHEN op = 'u' THEN 'update'
            WHEN op = 'd' THEN 'delete'
            WHEN NOT has_after THEN 'no_after'
            WHEN coalesce(tx_id, '') = '' OR coalesce(account_id, '') = '' THEN 'empty_ids'
            WHEN NOT coalesce(numbers_ok, false) THEN 'bad_number'
            ELSE 'ok' END AS class,
       count(*) AS records
FROM d GROUP BY 1
