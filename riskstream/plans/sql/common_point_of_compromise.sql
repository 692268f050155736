WITH latest AS (
  SELECT transaction_id, arg_max(struct_pack(ts := ts, card_id := card_id, merchant := merchant), ingest_ts) AS r
  FROM scored_rows WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), verdict AS (
  SELECT transaction_id, arg_max(v, (labelled_at, v = 'fraud')) AS v
  FROM (SELECT transaction_id, labelled_at, lower(trim(verdict)) AS v FROM verdicts)
  WHERE v IN ('fraud', 'legit') GROUP BY transaction_id
), uses AS (
  SELECT transaction_id, r.merchant AS merchant, r.card_id AS card_id, CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM latest WHERE r.ts IS NOT NULL AND r.card_id IS NOT NULL
), turned AS (
  SELECT card_id, min(day) AS turned FROM uses JOIN verdict USING (transaction_id) WHERE v = 'fraud' GROUP BY card_id
), counting AS (
  SELECT DISTINCT merchant, day, card_id, turned FROM uses LEFT JOIN turned USING (card_id) WHERE turned IS NULL OR turned > day
), usual AS (
  SELECT day, count(DISTINCT card_id) FILTER (WHERE turned IS NOT NULL) / count(DISTINCT card_id) AS share FROM counting GROUP BY day
)
SELECT merchant, day, count(*) AS cards, count(turned) AS later_fraud_cards,
       count(turned) / count(*) / nullif(any_value(share), 0) AS lift
FROM counting JOIN usual USING (day) GROUP BY merchant, day
