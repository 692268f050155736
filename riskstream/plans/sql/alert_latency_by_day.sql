WITH v AS (
  SELECT record_id, kafka_ts, s, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS j
  FROM (SELECT record_id, kafka_ts, s, regexp_replace(s, '("(amount|score)"\s*:\s*)(NaN|-?Infinity)', '\1"\3"', 'g') AS q
        FROM (SELECT record_id, kafka_ts, try(decode(value)) AS s FROM alert_messages))
),
valid AS (SELECT * FROM v WHERE j IS NOT NULL),
l AS (
  SELECT kafka_ts, json_extract_string(j, '$.ingest_ts') AS it FROM valid
),
t AS (
  SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS day,
         (epoch_us(kafka_ts) - epoch_us(TRY_CAST(it AS TIMESTAMPTZ))) / 1000000.0 AS latency_s
  FROM l WHERE regexp_full_match(it, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$') AND TRY_CAST(it AS TIMESTAMPTZ) IS NOT NULL
)
SELECT day, count(*) AS alerts, avg(latency_s) AS avg_latency_s, max(latency_s) AS max_latency_s,
       count(*) FILTER (WHERE latency_s > 3600) AS over_1h
FROM t GROUP BY day
