WITH v AS (
  SELECT transaction_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, labelled_at
  FROM verdicts
), valid AS (SELECT * FROM v WHERE verdict IN ('fraud', 'legit')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY labelled_at DESC, (verdict = 'fraud') DESC) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS labels
  FROM valid
)
SELECT transaction_id, verdict, labelled_at, labels FROM ranked WHERE rn = 1
