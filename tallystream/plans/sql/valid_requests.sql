SELECT request_id, account_id, amount_cents, reject_reason,
       lower(strip_accents(rtrim(account_id, ' '))) AS ak
FROM (
  SELECT request_id,
         CASE WHEN is_obj AND json_type(body, '$.accountId') = 'VARCHAR' AND json_extract_string(body, '$.accountId') <> ''
              THEN json_extract_string(body, '$.accountId') END AS account_id,
         CASE WHEN NOT is_obj THEN NULL
              WHEN json_type(body, '$.amountCents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.amountCents') AS BIGINT)
              WHEN json_type(body, '$.amountCents') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.amountCents'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.amountCents') AS BIGINT) END AS amount_cents,
         is_obj
  FROM (
    SELECT request_id, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM (SELECT DISTINCT ON (request_id) request_id, body FROM post_requests)
  )
) p, LATERAL (
  SELECT CASE WHEN NOT p.is_obj THEN 'malformed'
              WHEN p.account_id IS NULL THEN 'missing_account'
              WHEN p.amount_cents IS NULL THEN 'bad_amount' END AS reject_reason
)
