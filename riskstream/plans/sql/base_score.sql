-- Amounts as the message parser reads them: numbers, or the text "NaN"; bare NaN tokens are quoted first.
WITH p AS (SELECT record_id,
         CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE)
              WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN' THEN 'NaN'::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.is_high_risk_country') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_high_risk_country') AS BOOLEAN) END AS is_high_risk_country
  FROM (
    SELECT record_id, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
    FROM (SELECT record_id, regexp_replace(decode(value), '("amount"\s*:\s*)NaN', '\1"NaN"', 'g') AS q FROM tx_messages)
  ))
SELECT record_id, amount, CASE WHEN amount IS NULL THEN 0.0 ELSE least(1.0, amount / 1000.0) END AS base_score FROM p
