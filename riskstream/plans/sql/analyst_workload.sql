WITH v AS (
  SELECT analyst, transaction_id, CAST(timezone('UTC', labelled_at) AS DATE) AS day,
         lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict
  FROM verdicts
)
SELECT analyst, day, count(*) AS rows, count(DISTINCT transaction_id) AS transactions,
       count(*) FILTER (WHERE verdict IN ('fraud', 'legit')) AS valid,
       CASE WHEN count(*) FILTER (WHERE verdict IN ('fraud', 'legit')) > 0
            THEN (count(*) FILTER (WHERE verdict = 'fraud'))::DOUBLE
                 / count(*) FILTER (WHERE verdict IN ('fraud', 'legit')) END AS fraud_share
FROM v GROUP BY analyst, day
