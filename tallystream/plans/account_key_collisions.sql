WITH s AS (
  SELECT account_id FROM ledger_lines
  UNION ALL SELECT account_id FROM account_running
  UNION ALL SELECT account_id FROM ({{valid_requests}}) WHERE reject_reason IS NULL
), o AS (
  SELECT account_id, count(*) AS occurrences, lower(strip_accents(rtrim(account_id, ' '))) AS ak
  FROM s WHERE account_id IS NOT NULL GROUP BY account_id
), g AS (
  SELECT ak, min(account_id) AS group_key FROM o GROUP BY ak HAVING count(*) >= 2
)
SELECT o.account_id, g.group_key, o.occurrences FROM o JOIN g USING (ak)
