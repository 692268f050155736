SELECT transaction_id, ts, user_id, card_id, amount, currency, merchant, device_id, ip,
       is_high_risk_country, base_score, high_risk_flag, large_amount_flag, score, ingest_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC) AS rn
  FROM scored_rows WHERE transaction_id IS NOT NULL
) WHERE rn = 1
