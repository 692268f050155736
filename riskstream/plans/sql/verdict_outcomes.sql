WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC) AS rn FROM scored_rows WHERE transaction_id IS NOT NULL) WHERE rn = 1),
lv AS (SELECT transaction_id, verdict, labelled_at FROM (SELECT transaction_id, verdict, labelled_at, row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC, (verdict = 'fraud') DESC) AS rn FROM (SELECT transaction_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, labelled_at FROM verdicts) WHERE verdict IN ('fraud', 'legit')) WHERE rn = 1)
SELECT s.transaction_id, s.score, s.score >= 1.0 AS alerted, lv.verdict, lv.labelled_at,
       (epoch_us(lv.labelled_at) - epoch_us(s.ingest_ts)) / 3600000000.0 AS hours_to_label
FROM s JOIN lv USING (transaction_id)
