"""Options that readers and writers of Kafka topics are given; no broker is needed."""

from riskstream.sources.topics import KafkaTopic, kafka_write_options


def test_a_new_reader_starts_at_the_end_and_reads_committed_messages():
    got = KafkaTopic("transactions.raw", "broker:9092").read_options()
    assert got == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "transactions.raw", "startingOffsets": "latest",
                   "kafka.isolation.level": "read_committed", "failOnDataLoss": "true"}
    assert KafkaTopic("t", "b", "earliest", {"maxOffsetsPerTrigger": "9"}).read_options()["maxOffsetsPerTrigger"] == "9"


def test_a_writer_names_topic_and_checkpoint():
    assert kafka_write_options("transactions.alerts", "b:1", "/shared/c", {"kafka.acks": "all"}) == {
        "kafka.bootstrap.servers": "b:1", "topic": "transactions.alerts", "checkpointLocation": "/shared/c", "kafka.acks": "all"}
