WITH v AS (
  SELECT record_id, kafka_ts, s, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
  FROM (SELECT record_id, kafka_ts, s, regexp_replace(s, '("(amount|score)"\s*:\s*)(NaN|-?Infinity)', '\1"\3"', 'g') AS q
        FROM (SELECT record_id, kafka_ts, try(decode(value)) AS s FROM alert_messages))
),
valid AS (SELECT * FROM v WHERE j IS NOT NULL),
keyed AS (
  SELECT record_id, kafka_ts,
         CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
         CASE WHEN json_type(j, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.score') AS DOUBLE)
              WHEN json_type(j, '$.score') = 'VARCHAR' AND json_extract_string(j, '$.score') IN ('NaN', 'Infinity', '-Infinity')
              THEN CAST(json_extract_string(j, '$.score') AS DOUBLE) END AS score
  FROM valid
),
d AS (
  SELECT transaction_id, record_id, kafka_ts AS first_kafka_ts, copies, score FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, record_id) AS rn,
           count(*) OVER (PARTITION BY transaction_id) AS copies
    FROM keyed WHERE transaction_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT d.transaction_id, d.first_kafka_ts, d.copies FROM d
WHERE d.transaction_id NOT IN (SELECT transaction_id FROM scored_rows WHERE transaction_id IS NOT NULL)
