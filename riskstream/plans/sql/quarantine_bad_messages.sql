WITH t AS (
  SELECT record_id, kafka_partition, kafka_offset, decode(value) AS raw,
         regexp_replace(decode(value), '("amount"\s*:\s*)NaN', '\1"NaN"', 'g') AS q
  FROM tx_messages
)
SELECT record_id, kafka_partition, kafka_offset, raw,
       CASE WHEN raw IS NULL THEN 'null_value' ELSE 'not_json_object' END AS reason
FROM t
WHERE raw IS NULL OR NOT (CASE WHEN json_valid(q) THEN json_type(q) = 'OBJECT' ELSE false END)
