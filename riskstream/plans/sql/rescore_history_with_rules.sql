WITH r AS (SELECT * FROM rule_sets WHERE rule_version = 3),
parts AS (
  SELECT s.transaction_id, s.ingest_ts, s.score AS old_score,
         CASE WHEN s.amount IS NULL THEN 0.0 ELSE least(r.base_cap, s.amount / r.amount_scale) END AS base,
         CASE WHEN s.is_high_risk_country THEN 1 ELSE 0 END AS risk,
         CASE WHEN s.amount > r.large_above THEN 1 ELSE 0 END AS large,
         r.risk_weight, r.large_weight, r.alert_threshold
  FROM scored_rows s, r
),
scored AS (
  SELECT *, round((base + risk * risk_weight + large * large_weight)::VARCHAR::DECIMAL(38, 22), 3)::DOUBLE AS new_score
  FROM parts
)
SELECT transaction_id, ingest_ts, old_score, new_score, new_score >= alert_threshold AS new_alert FROM scored
