"""Sources and sinks: the Kafka broker, landing folders, exported tables and email."""
