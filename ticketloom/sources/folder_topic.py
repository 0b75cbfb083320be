"""Readers for records written by `Publisher.to_folder`, so producers and consumers can run without a broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.records import RECORD_SCHEMA
from ticketloom.sources.batch_size import with_file_limit


def stream_folder_topic(
    spark: SparkSession, path: str, **options: str | int
) -> DataFrame:
    """Stream the folder's records as messages, starting from the earliest."""
    return _to_messages(
        spark.readStream.schema(RECORD_SCHEMA)
        .options(**with_file_limit(spark, options))
        .parquet(path)
    )


def read_folder_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder's current records as a batch of messages."""
    return _to_messages(spark.read.schema(RECORD_SCHEMA).parquet(path))


def _to_messages(records: DataFrame) -> DataFrame:
    """Convert records to messages, treating each file as a partition and its modification time as the timestamp."""
    return records.select(
        F.xxhash64("_metadata.file_name").alias("msg_partition"),
        F.col("_metadata.row_index").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("msg_timestamp"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
