WITH r1 AS (SELECT * FROM rule_sets WHERE rule_version = 1),
r3 AS (SELECT * FROM rule_sets WHERE rule_version = 3),
s AS (SELECT DISTINCT transaction_id, amount, is_high_risk_country FROM scored_rows WHERE transaction_id IS NOT NULL),
sc AS (
  SELECT s.transaction_id,
    round((CASE WHEN s.amount IS NULL THEN 0.0 ELSE least(r1.base_cap, s.amount / r1.amount_scale) END
           + (CASE WHEN s.is_high_risk_country THEN 1 ELSE 0 END) * r1.risk_weight
           + (CASE WHEN s.amount > r1.large_above THEN 1 ELSE 0 END) * r1.large_weight)::VARCHAR::DECIMAL(38, 22), 3)::DOUBLE AS score_v1,
    round((CASE WHEN s.amount IS NULL THEN 0.0 ELSE least(r3.base_cap, s.amount / r3.amount_scale) END
           + (CASE WHEN s.is_high_risk_country THEN 1 ELSE 0 END) * r3.risk_weight
           + (CASE WHEN s.amount > r3.large_above THEN 1 ELSE 0 END) * r3.large_weight)::VARCHAR::DECIMAL(38, 22), 3)::DOUBLE AS score_v3,
    r1.alert_threshold AS t1, r3.alert_threshold AS t3
  FROM s, r1, r3
)
SELECT transaction_id, score_v1 >= t1 AS alert_v1, score_v3 >= t3 AS alert_v3, score_v1, score_v3
FROM sc WHERE (score_v1 >= t1) <> (score_v3 >= t3)
