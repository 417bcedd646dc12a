WITH lags AS (
  SELECT "partition",
         epoch_ms("timestamp") - epoch_ms(TRY_CAST(json_extract_string(a, '$.created_at') AS TIMESTAMPTZ)) AS lag_ms
  FROM ({{decoded_records}})
  WHERE readable AND op = 'c' AND json_type(a, '$.created_at') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(a, '$.created_at'),
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?')
), ranked AS (
  SELECT "partition", lag_ms,
         count(*) OVER (PARTITION BY "partition" ORDER BY lag_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY "partition") AS events
  FROM lags
)
SELECT "partition", max(events) AS events,
       min(CASE WHEN le * 100 >= events * 50 THEN lag_ms END) AS p50_ms,
       min(CASE WHEN le * 100 >= events * 99 THEN lag_ms END) AS p99_ms,
       max(lag_ms) AS max_ms
FROM ranked GROUP BY "partition"
