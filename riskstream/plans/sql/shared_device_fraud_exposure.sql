WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC) AS rn FROM scored_rows WHERE transaction_id IS NOT NULL) WHERE rn = 1),
lv AS (SELECT transaction_id, verdict, labelled_at FROM (SELECT transaction_id, verdict, labelled_at, row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC, (verdict = 'fraud') DESC) AS rn FROM (SELECT transaction_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, labelled_at FROM verdicts) WHERE verdict IN ('fraud', 'legit')) WHERE rn = 1)
SELECT s.device_id,
       count(*) FILTER (WHERE lv.verdict = 'fraud') AS fraud_transactions,
       count(*) FILTER (WHERE lv.verdict = 'legit') AS legit_transactions,
       count(*) FILTER (WHERE lv.verdict IS NULL) AS unlabelled_transactions,
       count(DISTINCT s.user_id) AS users
FROM s LEFT JOIN lv USING (transaction_id)
WHERE s.device_id IS NOT NULL
GROUP BY s.device_id
HAVING count(*) FILTER (WHERE lv.verdict = 'fraud') > 0
