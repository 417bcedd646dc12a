SELECT topic, "partition", "offset", value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records)
WHERE value IS NOT NULL
  AND NOT coalesce(CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(TRY(decode(value)))
                        THEN json_type(TRY(decode(value))) = 'OBJECT' END, false)
