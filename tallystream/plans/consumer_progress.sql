WITH d AS ({{deliveries}}),
latest AS (SELECT topic, "partition", max("offset") AS latest_offset FROM change_records GROUP BY ALL),
marked AS (SELECT d.*, tx_id IN (SELECT tx_id FROM processed_ids) AS done FROM d),
last AS (SELECT topic, "partition", max("offset") FILTER (WHERE done) AS last_processed_offset FROM marked GROUP BY ALL),
pend AS (
  SELECT m.topic, m."partition",
         count(*) FILTER (WHERE l.last_processed_offset IS NULL OR m."offset" > l.last_processed_offset) AS pending
  FROM marked m JOIN last l USING (topic, "partition") GROUP BY ALL
)
SELECT latest.topic, latest."partition", latest_offset, last.last_processed_offset, coalesce(pend.pending, 0) AS pending
FROM latest LEFT JOIN last USING (topic, "partition") LEFT JOIN pend USING (topic, "partition")
