"""Health monitoring queries for the ticket topic."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import sla, topic_health
from ticketloom.operators.sketches import daily_delay_quantiles
from ticketloom.sources.tables import read_table


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each partition's offsets, volume and load to monitor skew and retention."""
    return topic_health.summarize_partitions(
        read_table(spark, data_dir, "ticket_messages")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps within each partition, which indicate lost or deleted messages."""
    return topic_health.find_offset_gaps(read_table(spark, data_dir, "ticket_messages"))


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 longest idle periods and the backlog after each, to detect outages."""
    return topic_health.find_longest_idle_periods(
        read_table(spark, data_dir, "ticket_messages")
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose messages are not keyed by ticket id or span multiple partitions."""
    return topic_health.audit_message_keys(
        read_table(spark, data_dir, "ticket_messages")
    )


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets that would be late under watermark delays from zero minutes to one day."""
    return topic_health.count_late_by_watermark(
        read_table(spark, data_dir, "ticket_messages")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 latency from creation to arrival."""
    return daily_delay_quantiles(read_table(spark, data_dir, "ticket_messages"))


def sla_lost_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the SLA consumed before tickets reach the topic, by week and priority."""
    return sla.compute_sla_transit_share(read_table(spark, data_dir, "ticket_messages"))


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery delays to help choose a retention period for deduplication state."""
    return topic_health.count_duplicates_beyond_retention(
        read_table(spark, data_dir, "ticket_messages")
    )
