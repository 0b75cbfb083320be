"""Publish tickets as keyed JSON records to Kafka or a folder-backed topic."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.operators.records import encode
from ticketloom.settings import Settings

# Require acknowledgement from all in-sync replicas, and retry failed sends up to five times.
DELIVERY_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5"}


@dataclass(frozen=True)
class Publisher:
    """Encodes tickets and publishes them from parallel tasks with at-least-once delivery."""

    format: str
    options: dict[str, str]

    @classmethod
    def to_topic(cls, settings: Settings, **options: str) -> Self:
        """Create a Kafka publisher. `options`, such as security settings, are passed to the connector."""
        topic_options = {
            "kafka.bootstrap.servers": settings.brokers,
            "topic": settings.topic,
        }
        return cls("kafka", topic_options | DELIVERY_OPTIONS | options)

    @classmethod
    def to_folder(cls, path: str) -> Self:
        """Create a publisher that appends the same key and value bytes to a Parquet folder, without a broker."""
        return cls("parquet", {"path": path})

    def send(self, tickets: DataFrame) -> None:
        """Publish a batch of tickets."""
        encode(tickets).write.save(format=self.format, mode="append", **self.options)

    def writer(self, tickets: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of tickets."""
        writer = tickets.writeStream.foreachBatch(
            lambda batch_df, _: self.send(batch_df)
        )
        return writer.option("checkpointLocation", checkpoint)
