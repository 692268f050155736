"""riskstream: rule-based risk scoring of card transactions on Spark.

Raw transaction messages (a Kafka topic, or records landed as Parquet) are
decoded, parsed, scored with a versioned rule set, stored as a Parquet table
and published as alerts; alerts become a CSV label queue for analysts.
Every step is a DataFrame-to-DataFrame transform built from Spark's own
functions, so the same code serves batch jobs and Structured Streaming.
"""

__all__ = ["schemas", "session"]
