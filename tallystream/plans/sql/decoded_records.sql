SELECT topic, "partition", "offset", "timestamp", tombstone, readable,
       CASE WHEN readable AND json_type(e, '$.op') = 'VARCHAR' THEN json_extract_string(e, '$.op') END AS op,
       coalesce(readable AND json_type(e, '$.after') = 'OBJECT', false) AS has_after,
       CASE WHEN readable AND json_type(e, '$.after') = 'OBJECT' THEN json_extract(e, '$.after') END AS a,
       CASE WHEN readable AND json_type(e, '$.source') = 'OBJECT' THEN json_extract(e, '$.source') END AS src
FROM (
  SELECT *, CASE WHEN readable THEN
              CASE WHEN json_type(t, '$.payload') = 'OBJECT' THEN json_extract(t, '$.payload') ELSE json(t) END
            END AS e
  FROM (
    SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS readable
    FROM (
      SELECT topic, "partition", "offset", "timestamp", value IS NULL AS tombstone, TRY(decode(value)) AS t
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records)
    )
  )
)
