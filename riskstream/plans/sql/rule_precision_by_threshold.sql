WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC) AS rn FROM scored_rows WHERE transaction_id IS NOT NULL) WHERE rn = 1),
lv AS (SELECT transaction_id, verdict, labelled_at FROM (SELECT transaction_id, verdict, labelled_at, row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC, (verdict = 'fraud') DESC) AS rn FROM (SELECT transaction_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, labelled_at FROM verdicts) WHERE verdict IN ('fraud', 'legit')) WHERE rn = 1),
j AS (SELECT s.score, lv.verdict = 'fraud' AS fraud FROM s JOIN lv USING (transaction_id)),
t AS (SELECT round(0.5 + 0.1 * i, 1)::DOUBLE AS threshold FROM range(15) r(i)),
c AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE j.score >= t.threshold AND j.fraud) AS tp,
         count(*) FILTER (WHERE j.score >= t.threshold AND NOT j.fraud) AS fp,
         count(*) FILTER (WHERE j.score < t.threshold AND j.fraud) AS fn,
         count(*) FILTER (WHERE j.score < t.threshold AND NOT j.fraud) AS tn
  FROM t, j GROUP BY t.threshold
)
SELECT threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
FROM c
