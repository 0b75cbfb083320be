"""Tests for the options passed to the Kafka connector. No broker is required."""

from unittest.mock import Mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tests.support import MONDAY, append_parquet_file, make_message, ticket
from ticketloom.functions.times import HOUR
from ticketloom.model import MESSAGE_SCHEMA
from ticketloom.settings import Settings
from ticketloom.sources.batch_size import with_file_limit, with_message_limit
from ticketloom.sources.kafka import time_range_options, read_topic
from ticketloom.sources.tables import stream_table, table_path

CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_settings_fall_back_to_defaults():
    assert Settings.from_environment({"KAFKA_TOPIC": ""}) == Settings(
        "localhost:9092", "client_tickets", "./data/output/tickets"
    )


def test_enrich_command_subscribes_from_earliest_offset(
    spark, command, environment, monkeypatch, tmp_path
):
    append_parquet_file(tmp_path, "ticket_messages", [make_message(0, ticket())])
    records = stream_table(spark, tmp_path, "ticket_messages").toDF(
        "partition", "offset", "timestamp", "key", "value"
    )
    monkeypatch.setattr(
        DataStreamReader, "load", mock_load := Mock(return_value=records)
    )

    command("enrich", "--catch-up", "--option", "maxOffsetsPerTrigger=500")

    assert mock_load.call_args.kwargs.items() >= {
        ("format", "kafka"),
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("subscribe", "support"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "500"),
    }
    assert (
        spark.read.json(str(tmp_path / "out" / "json")).first().support_team
        == "TechSupport_Tier2"
    )


def test_default_batch_limit_applies_unless_overridden(spark):
    assert with_file_limit(spark, {}).keys() == {"maxBytesPerTrigger"}
    assert with_file_limit(spark, {"maxfilespertrigger": 2}) == {
        "maxfilespertrigger": 2
    }
    assert with_message_limit(spark, {"minPartitions": 9}).keys() == {
        "minPartitions",
        "maxOffsetsPerTrigger",
    }


def test_read_topic_passes_time_range_and_returns_message_schema(spark):
    mock_spark = Mock()
    mock_spark.read.load.return_value = spark.createDataFrame([], CONNECTOR_SCHEMA)
    messages = read_topic(
        mock_spark, Settings(), **time_range_options(MONDAY, MONDAY + HOUR)
    )
    options = mock_spark.read.load.call_args.kwargs
    assert (options["startingTimestamp"], options["endingTimestamp"]) == (
        "1772442000000",
        "1772445600000",
    )
    assert messages.schema == StructType.fromDDL(MESSAGE_SCHEMA)


def test_publish_command_writes_to_kafka_with_acks_all(
    command, environment, monkeypatch, tmp_path
):
    append_parquet_file(tmp_path, "tickets", [ticket()])
    monkeypatch.setattr(DataFrameWriter, "save", mock_save := Mock())
    command("publish", table_path(tmp_path, "tickets"))
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "support",
        "kafka.acks": "all",
        "kafka.retries": "5",
    }
