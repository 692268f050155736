SELECT transaction_id, user_id, card_id, amount, currency, merchant, device_id, ip, score, ingest_ts
FROM scored_rows WHERE score >= 1.0
