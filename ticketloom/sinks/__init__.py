"""Output sinks: Kafka, files, the console and idempotent Parquet stores."""
