WITH v AS (
  SELECT transaction_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, labelled_at
  FROM verdicts
)
SELECT transaction_id,
       count(*) FILTER (WHERE verdict = 'fraud') AS n_fraud,
       count(*) FILTER (WHERE verdict = 'legit') AS n_legit,
       min(labelled_at) AS first_labelled_at,
       max(labelled_at) AS last_labelled_at
FROM v WHERE verdict IN ('fraud', 'legit')
GROUP BY transaction_id
HAVING count(*) FILTER (WHERE verdict = 'fraud') > 0 AND count(*) FILTER (WHERE verdict = 'legit') > 0
