SELECT topic, "partition", "offset", op FROM ({{decoded_records}}) WHERE readable AND op IN ('c', 'r')
