WITH p AS (SELECT record_id,
         CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE)
              WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN' THEN 'NaN'::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.is_high_risk_country') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_high_risk_country') AS BOOLEAN) END AS is_high_risk_country
  FROM (
    SELECT record_id, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
    FROM (SELECT record_id, regexp_replace(decode(value), '("amount"\s*:\s*)NaN', '\1"NaN"', 'g') AS q FROM tx_messages)
  )),
s AS (
  SELECT amount,
         round((CASE WHEN amount IS NULL THEN 0.0 ELSE least(1.0, amount / 1000.0) END
                + (CASE WHEN is_high_risk_country THEN 1 ELSE 0 END) * 0.5
                + (CASE WHEN amount > 700 THEN 1 ELSE 0 END) * 0.4)::VARCHAR::DECIMAL(38, 22), 3)::DOUBLE AS score
  FROM p
)
SELECT (floor(amount / 50) * 50)::DOUBLE AS bucket_start, count(*) AS transactions,
       count(*) FILTER (WHERE score >= 1.0) AS alerts
FROM s WHERE amount IS NOT NULL AND NOT isnan(amount)
GROUP BY 1
