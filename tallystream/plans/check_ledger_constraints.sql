SELECT t AS table_name, 'not_null' AS rule, c AS column_name, v AS value, count(*) AS rows FROM (
  SELECT 'ledger_lines' AS t, 'id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE id IS NULL
  UNION ALL
  SELECT 'ledger_lines' AS t, 'account_id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE account_id IS NULL
  UNION ALL
  SELECT 'ledger_lines' AS t, 'tx_id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE tx_id IS NULL
  UNION ALL
  SELECT 'ledger_lines' AS t, 'amount_cents' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE amount_cents IS NULL
  UNION ALL
  SELECT 'ledger_lines' AS t, 'event_seq' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE event_seq IS NULL
  UNION ALL
  SELECT 'ledger_lines' AS t, 'balance_after' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE balance_after IS NULL
  UNION ALL
  SELECT 'ledger_lines' AS t, 'created_at' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE created_at IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE id IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'account_id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE account_id IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'tx_id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE tx_id IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'amount_cents' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE amount_cents IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'event_seq' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE event_seq IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'balance_after' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE balance_after IS NULL
  UNION ALL
  SELECT 'ledger_prior' AS t, 'created_at' AS c, CAST(id AS VARCHAR) AS v FROM ledger_prior WHERE created_at IS NULL
  UNION ALL
  SELECT 'account_running' AS t, 'account_id' AS c, CAST(account_id AS VARCHAR) AS v FROM account_running WHERE account_id IS NULL
  UNION ALL
  SELECT 'account_running' AS t, 'balance_cents' AS c, CAST(account_id AS VARCHAR) AS v FROM account_running WHERE balance_cents IS NULL
  UNION ALL
  SELECT 'account_running' AS t, 'next_seq' AS c, CAST(account_id AS VARCHAR) AS v FROM account_running WHERE next_seq IS NULL
  UNION ALL
  SELECT 'account_projection' AS t, 'account_id' AS c, CAST(account_id AS VARCHAR) AS v FROM account_projection WHERE account_id IS NULL
  UNION ALL
  SELECT 'account_projection' AS t, 'balance_cents' AS c, CAST(account_id AS VARCHAR) AS v FROM account_projection WHERE balance_cents IS NULL
  UNION ALL
  SELECT 'account_projection' AS t, 'last_event_seq' AS c, CAST(account_id AS VARCHAR) AS v FROM account_projection WHERE last_event_seq IS NULL
  UNION ALL
  SELECT 'account_projection' AS t, 'updated_at' AS c, CAST(account_id AS VARCHAR) AS v FROM account_projection WHERE updated_at IS NULL
  UNION ALL
  SELECT 'processed_ids' AS t, 'tx_id' AS c, CAST(tx_id AS VARCHAR) AS v FROM processed_ids WHERE tx_id IS NULL
  UNION ALL
  SELECT 'processed_ids' AS t, 'applied_at' AS c, CAST(tx_id AS VARCHAR) AS v FROM processed_ids WHERE applied_at IS NULL
) GROUP BY ALL
UNION ALL
SELECT t, 'unique', c, v, n FROM (
  SELECT 'ledger_lines' AS t, 'id' AS c, CAST(id AS VARCHAR) AS v, count(*) AS n FROM ledger_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'ledger_lines', 'tx_id', tx_id, count(*) FROM ledger_lines WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1
  UNION ALL SELECT 'ledger_prior', 'id', CAST(id AS VARCHAR), count(*) FROM ledger_prior WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'ledger_prior', 'tx_id', tx_id, count(*) FROM ledger_prior WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1
  UNION ALL SELECT 'account_running', 'account_id', account_id, count(*) FROM account_running WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'account_projection', 'account_id', account_id, count(*) FROM account_projection WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'processed_ids', 'tx_id', tx_id, count(*) FROM processed_ids WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1
)
UNION ALL
SELECT t, 'max_length', c, v, count(*) FROM (
  SELECT 'ledger_lines' AS t, 'account_id' AS c, CAST(id AS VARCHAR) AS v FROM ledger_lines WHERE length(account_id) > 64
  UNION ALL SELECT 'ledger_lines', 'tx_id', CAST(id AS VARCHAR) FROM ledger_lines WHERE length(tx_id) > 128
  UNION ALL SELECT 'ledger_prior', 'account_id', CAST(id AS VARCHAR) FROM ledger_prior WHERE length(account_id) > 64
  UNION ALL SELECT 'ledger_prior', 'tx_id', CAST(id AS VARCHAR) FROM ledger_prior WHERE length(tx_id) > 128
  UNION ALL SELECT 'account_running', 'account_id', account_id FROM account_running WHERE length(account_id) > 64
  UNION ALL SELECT 'account_projection', 'account_id', account_id FROM account_projection WHERE length(account_id) > 64
  UNION ALL SELECT 'account_projection', 'last_tx_id', account_id FROM account_projection WHERE length(last_tx_id) > 128
  UNION ALL SELECT 'processed_ids', 'tx_id', tx_id FROM processed_ids WHERE length(tx_id) > 128
) GROUP BY ALL
