"""Sources and sinks: stored tables, topics (Kafka or landed files), queue files."""
