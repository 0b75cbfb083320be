"""Queries that analyze request text and link related tickets."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.learning.labels import suggest_priorities, suggest_types
from ticketloom.operators import threads, wording
from ticketloom.operators.incidents import find_incidents
from ticketloom.sources.tables import read_table

_TRAINING_CUTOFF = datetime(2026, 4, 6, tzinfo=UTC)


def top_request_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's 20 most frequent requests, ignoring numbers, as candidates for canned responses."""
    return wording.find_frequent_patterns(read_table(spark, data_dir, "tickets"))


def trending_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's ten fastest-growing terms to detect emerging issues."""
    return wording.find_trending_terms(read_table(spark, data_dir, "tickets"))


def resubmitted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that a customer resubmitted under a new id on the same day, as candidates for merging."""
    return wording.find_resubmissions(read_table(spark, data_dir, "tickets"))


def ticket_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that reference each other, directly or transitively, into threads."""
    return threads.find_threads(read_table(spark, data_dir, "tickets"))


def follow_up_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each follow-up ticket back to its root request."""
    return threads.trace_follow_ups(read_table(spark, data_dir, "tickets"))


def shared_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets in which many customers report the same issue within hours, so they can share a response."""
    return find_incidents(read_table(spark, data_dir, "tickets"))


def predict_request_type(
    spark: SparkSession, data_dir: str, cutoff: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Predict a request type and team from the text, for new tickets and those with an unknown type."""
    return suggest_types(read_table(spark, data_dir, "tickets"), cutoff)


def predict_priority(
    spark: SparkSession, data_dir: str, cutoff: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Predict a priority and SLA from text and type, for new tickets and those with an unknown priority."""
    return suggest_priorities(read_table(spark, data_dir, "tickets"), cutoff)
