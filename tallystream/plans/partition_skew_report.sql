WITH k AS (
  SELECT topic, "partition", TRY(decode(key)) AS t
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records)
), a AS (
  SELECT topic, "partition",
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN
           CASE WHEN json_type(t, '$.payload') = 'OBJECT' THEN
                  CASE WHEN json_type(t, '$.payload.account_id') = 'VARCHAR' THEN json_extract_string(t, '$.payload.account_id') END
                WHEN json_type(t, '$.account_id') = 'VARCHAR' THEN json_extract_string(t, '$.account_id') END
         END AS account
  FROM k
), c AS (
  SELECT topic, "partition", account, count(*) AS n FROM a GROUP BY ALL
)
SELECT topic, "partition", sum(n) AS records, count(account) AS accounts,
       arg_min(account, (-n, account)) FILTER (WHERE account IS NOT NULL) AS top_account,
       max(n) FILTER (WHERE account IS NOT NULL) AS top_records
FROM c GROUP BY topic, "partition"
