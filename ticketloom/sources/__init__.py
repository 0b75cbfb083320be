"""Ticket sources: Kafka, Parquet tables, export files and the generator."""
