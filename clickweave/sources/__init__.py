"""Readers and writers: Parquet feeds, raw text, typed ingest, JDBC lookups, Kafka topics."""
