WITH p0 AS (SELECT record_id, kafka_ts, kafka_partition, kafka_offset,
         CASE WHEN json_type(j, '$.timestamp') NOT IN ('NULL') THEN json_extract_string(j, '$.timestamp') END AS t,
         CASE WHEN json_type(j, '$.labels') NOT IN ('NULL') THEN CAST(json_extract(j, '$.labels') AS VARCHAR) END AS labels,
         q IS NULL AS null_value, q IS NOT NULL AND j IS NULL AS not_object,
         CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE)
              WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN' THEN 'NaN'::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.is_high_risk_country') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_high_risk_country') AS BOOLEAN) END AS is_high_risk_country,
         CASE WHEN json_type(j, '$.transaction_id') NOT IN ('NULL') THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
         CASE WHEN json_type(j, '$.user_id') NOT IN ('NULL') THEN json_extract_string(j, '$.user_id') END AS user_id,
         CASE WHEN json_type(j, '$.card_id') NOT IN ('NULL') THEN json_extract_string(j, '$.card_id') END AS card_id,
         CASE WHEN json_type(j, '$.currency') NOT IN ('NULL') THEN json_extract_string(j, '$.currency') END AS currency,
         CASE WHEN json_type(j, '$.merchant') NOT IN ('NULL') THEN json_extract_string(j, '$.merchant') END AS merchant,
         CASE WHEN json_type(j, '$.device_id') NOT IN ('NULL') THEN json_extract_string(j, '$.device_id') END AS device_id,
         CASE WHEN json_type(j, '$.ip') NOT IN ('NULL') THEN json_extract_string(j, '$.ip') END AS ip
  FROM (
    SELECT record_id, kafka_ts, kafka_partition, kafka_offset, q, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
    FROM (SELECT record_id, kafka_ts, kafka_partition, kafka_offset, regexp_replace(decode(value), '("amount"\s*:\s*)NaN', '\1"NaN"', 'g') AS q FROM tx_messages)
  )),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN TRY_CAST(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1) || 'T' || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?$', 2), ''), '00:00') || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?$', 3), ''), ':00') || regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?$', 4) || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?$', 5), ''), 'Z') AS TIMESTAMPTZ) END AS ts FROM p0),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
    FROM p WHERE transaction_id IS NOT NULL
  ) WHERE rn = 1
),
a AS (SELECT transaction_id, card_id, amount FROM k
      WHERE card_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
s AS (SELECT card_id, count(*) AS n, avg(amount) AS card_mean, stddev_samp(amount) AS card_stddev
      FROM a GROUP BY card_id HAVING count(*) >= 10 AND stddev_samp(amount) > 0)
SELECT a.transaction_id, a.card_id, a.amount, s.card_mean, s.card_stddev,
       (a.amount - s.card_mean) / s.card_stddev AS z
FROM a JOIN s USING (card_id)
WHERE abs((a.amount - s.card_mean) / s.card_stddev) > 3
