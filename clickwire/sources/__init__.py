"""Readers: Parquet tables, offline topics and Kafka topics."""
