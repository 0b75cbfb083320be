"""Data quality reports for tickets and their payloads."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import quality
from ticketloom.operators.sampling import sample_for_routing_review
from ticketloom.sources.tables import read_table


def ticket_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ticket id uniqueness by comparing total and distinct counts."""
    return quality.audit_ticket_ids(read_table(spark, data_dir, "tickets"))


def ticket_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate id as a redelivery, an edited copy or a collision between different tickets."""
    return quality.find_duplicate_ids(read_table(spark, data_dir, "tickets"))


def ticket_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticket field: null, empty and distinct counts, lengths and the most common value."""
    return quality.profile_fields(read_table(spark, data_dir, "tickets"))


def default_rule_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown types and priorities that silently fall back to the default team or the longest SLA."""
    return quality.find_default_fallbacks(read_table(spark, data_dir, "tickets"))


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of valid messages and of each reject reason, to detect faulty producers."""
    return quality.count_daily_outcomes(read_table(spark, data_dir, "ticket_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload keys and value types, which the fixed schema may drop or cast to strings."""
    return quality.detect_schema_drift(read_table(spark, data_dir, "ticket_messages"))


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that duplicate an earlier file under another name and would be loaded twice."""
    return quality.find_duplicate_files(read_table(spark, data_dir, "ticket_files"))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a deterministic 2% sample of valid tickets for manual review, stratified by team and priority."""
    return sample_for_routing_review(read_table(spark, data_dir, "tickets"), seed=seed)
