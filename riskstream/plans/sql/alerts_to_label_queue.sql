WITH v AS (
  SELECT record_id, kafka_ts, s, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
  FROM (SELECT record_id, kafka_ts, s, regexp_replace(s, '("(amount|score)"\s*:\s*)(NaN|-?Infinity)', '\1"\3"', 'g') AS q
        FROM (SELECT record_id, kafka_ts, try(decode(value)) AS s FROM alert_messages))
),
valid AS (SELECT * FROM v WHERE j IS NOT NULL),
r AS (SELECT record_id, '2025-04-01 00:00:00' AS queued_at,
       coalesce(CASE WHEN json_type(j, '$.transaction_id') <> 'NULL' THEN json_extract_string(j, '$.transaction_id') END, '') AS tx_id,
       coalesce(CASE WHEN json_type(j, '$.user_id') <> 'NULL' THEN json_extract_string(j, '$.user_id') END, '') AS user_id,
       coalesce(CASE WHEN json_type(j, '$.card_id') <> 'NULL' THEN json_extract_string(j, '$.card_id') END, '') AS card_id,
       coalesce(CASE WHEN json_type(j, '$.amount') <> 'NULL' THEN json_extract_string(j, '$.amount') END, '') AS amount,
       coalesce(CASE WHEN json_type(j, '$.currency') <> 'NULL' THEN json_extract_string(j, '$.currency') END, '') AS currency,
       coalesce(CASE WHEN json_type(j, '$.merchant') <> 'NULL' THEN json_extract_string(j, '$.merchant') END, '') AS merchant,
       coalesce(CASE WHEN json_type(j, '$.score') <> 'NULL' THEN json_extract_string(j, '$.score') END, '') AS score
      FROM valid)
SELECT record_id, queued_at, tx_id, user_id, card_id, amount, currency, merchant, score, CASE WHEN contains(queued_at, ',') OR contains(queued_at, '"') OR contains(queued_at, chr(10)) OR contains(queued_at, chr(13)) THEN '"' || replace(queued_at, '"', '""') || '"' ELSE queued_at END || ',' || CASE WHEN contains(tx_id, ',') OR contains(tx_id, '"') OR contains(tx_id, chr(10)) OR contains(tx_id, chr(13)) THEN '"' || replace(tx_id, '"', '""') || '"' ELSE tx_id END || ',' || CASE WHEN contains(user_id, ',') OR contains(user_id, '"') OR contains(user_id, chr(10)) OR contains(user_id, chr(13)) THEN '"' || replace(user_id, '"', '""') || '"' ELSE user_id END || ',' || CASE WHEN contains(card_id, ',') OR contains(card_id, '"') OR contains(card_id, chr(10)) OR contains(card_id, chr(13)) THEN '"' || replace(card_id, '"', '""') || '"' ELSE card_id END || ',' || CASE WHEN contains(amount, ',') OR contains(amount, '"') OR contains(amount, chr(10)) OR contains(amount, chr(13)) THEN '"' || replace(amount, '"', '""') || '"' ELSE amount END || ',' || CASE WHEN contains(currency, ',') OR contains(currency, '"') OR contains(currency, chr(10)) OR contains(currency, chr(13)) THEN '"' || replace(currency, '"', '""') || '"' ELSE currency END || ',' || CASE WHEN contains(merchant, ',') OR contains(merchant, '"') OR contains(merchant, chr(10)) OR contains(merchant, chr(13)) THEN '"' || replace(merchant, '"', '""') || '"' ELSE merchant END || ',' || CASE WHEN contains(score, ',') OR contains(score, '"') OR contains(score, chr(10)) OR contains(score, chr(13)) THEN '"' || replace(score, '"', '""') || '"' ELSE score END AS line FROM r
