WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM tx_messages),
o AS (
  SELECT topic, kafka_partition, kafka_offset,
         lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev
  FROM d
),
g AS (
  SELECT topic, kafka_partition, count(*) AS distinct_offsets,
         count(*) FILTER (WHERE kafka_offset - prev > 1) AS gaps,
         coalesce(sum(kafka_offset - prev - 1) FILTER (WHERE kafka_offset - prev > 1), 0) AS missing
  FROM o GROUP BY topic, kafka_partition
),
t AS (SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset,
             max(kafka_offset) AS max_offset FROM tx_messages GROUP BY topic, kafka_partition)
SELECT t.topic, t.kafka_partition, t.records, t.min_offset, t.max_offset, g.distinct_offsets,
       g.gaps, g.missing::BIGINT AS missing, t.records - g.distinct_offsets AS repeated
FROM t JOIN g USING (topic, kafka_partition)
