WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC) AS rn FROM scored_rows WHERE transaction_id IS NOT NULL) WHERE rn = 1),
lv AS (SELECT transaction_id, verdict, labelled_at FROM (SELECT transaction_id, verdict, labelled_at, row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC, (verdict = 'fraud') DESC) AS rn FROM (SELECT transaction_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, labelled_at FROM verdicts) WHERE verdict IN ('fraud', 'legit')) WHERE rn = 1)
SELECT s.merchant, count(*) AS transactions,
       count(*) FILTER (WHERE s.score >= 1.0) AS alerts,
       count(lv.verdict) AS labelled,
       count(*) FILTER (WHERE lv.verdict = 'fraud') AS fraud,
       CASE WHEN count(lv.verdict) > 0
            THEN (count(*) FILTER (WHERE lv.verdict = 'fraud'))::DOUBLE / count(lv.verdict) END AS fraud_share
FROM s LEFT JOIN lv USING (transaction_id)
GROUP BY s.merchant
