"""Data sources and sinks: tables, the archive, streaming inboxes, Kafka topics and scratch storage."""
