WITH v AS (
  SELECT record_id, kafka_ts, s, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
  FROM (SELECT record_id, kafka_ts, s, regexp_replace(s, '("(amount|score)"\s*:\s*)(NaN|-?Infinity)', '\1"\3"', 'g') AS q
        FROM (SELECT record_id, kafka_ts, try(decode(value)) AS s FROM alert_messages))
),
valid AS (SELECT * FROM v WHERE j IS NOT NULL)
SELECT record_id,
       coalesce(CASE WHEN json_type(j, '$.transaction_id') <> 'NULL' THEN json_extract_string(j, '$.transaction_id') END, '') AS tx_id,
       coalesce(CASE WHEN json_type(j, '$.user_id') <> 'NULL' THEN json_extract_string(j, '$.user_id') END, '') AS user_id,
       coalesce(CASE WHEN json_type(j, '$.card_id') <> 'NULL' THEN json_extract_string(j, '$.card_id') END, '') AS card_id,
       coalesce(CASE WHEN json_type(j, '$.amount') <> 'NULL' THEN json_extract_string(j, '$.amount') END, '') AS amount,
       coalesce(CASE WHEN json_type(j, '$.currency') <> 'NULL' THEN json_extract_string(j, '$.currency') END, '') AS currency,
       coalesce(CASE WHEN json_type(j, '$.merchant') <> 'NULL' THEN json_extract_string(j, '$.merchant') END, '') AS merchant,
       coalesce(CASE WHEN json_type(j, '$.score') <> 'NULL' THEN json_extract_string(j, '$.score') END, '') AS score
FROM valid
