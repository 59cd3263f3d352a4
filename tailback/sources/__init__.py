"""Data sources and sinks: input tables, persisted results, Kafka and JDBC."""
