"""Kafka readers for the ticket topic. Requires Spark's Kafka connector on the classpath."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.settings import Settings
from ticketloom.sources.batch_size import MESSAGES_PER_TASK, with_message_limit


def consumer_options(settings: Settings) -> dict[str, str]:
    """Return options for subscribing to the topic from the earliest offset."""
    return {
        "kafka.bootstrap.servers": settings.brokers,
        "subscribe": settings.topic,
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
    }


def time_range_options(start: datetime, end: datetime) -> dict[str, str]:
    """Return options for reading a time range, which the brokers resolve to per-partition offsets."""
    return {
        "startingTimestamp": str(int(start.timestamp() * 1000)),
        "endingTimestamp": str(int(end.timestamp() * 1000)),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def to_messages(records: DataFrame) -> DataFrame:
    """Rename and cast the connector's columns to match `MESSAGE_SCHEMA`."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        *(
            F.col(name).alias(f"msg_{name}")
            for name in ("offset", "timestamp", "key", "value")
        ),
    )


def stream_topic(
    spark: SparkSession, settings: Settings, **options: str | int
) -> DataFrame:
    """Stream messages from the topic. `options`, such as `maxOffsetsPerTrigger`, are passed to the connector."""
    options = {**consumer_options(settings), **with_message_limit(spark, options)}
    return to_messages(spark.readStream.load(format="kafka", **options))


def read_topic(
    spark: SparkSession, settings: Settings, **options: str | int
) -> DataFrame:
    """Read the topic's current messages as a batch. Pass `time_range_options` to read only a time range."""
    return to_messages(
        spark.read.load(format="kafka", **consumer_options(settings) | options)
    )
