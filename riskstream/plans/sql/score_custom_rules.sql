WITH p AS (SELECT record_id,
         CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE)
              WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN' THEN 'NaN'::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.is_high_risk_country') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_high_risk_country') AS BOOLEAN) END AS is_high_risk_country
  FROM (
    SELECT record_id, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
    FROM (SELECT record_id, regexp_replace(decode(value), '("amount"\s*:\s*)NaN', '\1"NaN"', 'g') AS q FROM tx_messages)
  )),
r AS (SELECT * FROM rule_sets WHERE rule_version = 3),
parts AS (
  SELECT p.record_id,
         CASE WHEN p.amount IS NULL THEN 0.0 ELSE least(r.base_cap, p.amount / r.amount_scale) END AS base_score,
         CASE WHEN p.is_high_risk_country THEN 1 ELSE 0 END AS high_risk_flag,
         CASE WHEN p.amount > r.large_above THEN 1 ELSE 0 END AS large_amount_flag,
         r.risk_weight, r.large_weight, r.alert_threshold
  FROM p, r
),
s AS (
  SELECT *, round((base_score + high_risk_flag * risk_weight + large_amount_flag * large_weight)::VARCHAR::DECIMAL(38, 22), 3)::DOUBLE AS score
  FROM parts
)
SELECT record_id, base_score, high_risk_flag::INTEGER AS high_risk_flag, large_amount_flag::INTEGER AS large_amount_flag,
       score, score >= alert_threshold AS alert
FROM s
