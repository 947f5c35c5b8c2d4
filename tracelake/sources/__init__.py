"""Data sources and sinks: input tables, Kafka, wire formats and output tables."""
