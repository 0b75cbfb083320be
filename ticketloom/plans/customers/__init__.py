"""Customer analytics queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.jobs.customer_sketches import CustomerSketches
from ticketloom.learning.returns import score_returns
from ticketloom.learning.segments import segment_customers
from ticketloom.operators import customers
from ticketloom.sources.tables import read_table
from ticketloom.workspace import new_folder


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with volume, urgency, primary team and contact frequency."""
    return customers.build_customer_profiles(read_table(spark, data_dir, "tickets"))


def top_customers_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten customers by ticket count."""
    return customers.get_top_customers_by_team(read_table(spark, data_dir, "tickets"))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by volume, with cumulative shares to show workload concentration."""
    return customers.compute_volume_concentration(
        read_table(spark, data_dir, "tickets")
    )


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often customers contact the same team again within a week, a sign of unresolved requests."""
    return customers.weekly_repeats(read_table(spark, data_dir, "tickets"))


def team_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which team receives a customer's next ticket, and the time between the two tickets."""
    return customers.transitions(read_table(spark, data_dir, "tickets"))


def customer_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new customers that raises tickets in each later week."""
    return customers.compute_retention_cohorts(read_table(spark, data_dir, "tickets"))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's daily and rolling 28-day distinct customers from stored daily sketches."""
    store = CustomerSketches(spark, new_folder(spark, "customer-sketches"))
    store.add(read_table(spark, data_dir, "tickets"), load_no=0)
    return store.rolling()


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular customers into four segments by their ticket distribution across teams."""
    return segment_customers(read_table(spark, data_dir, "tickets"))


def predict_customer_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 13, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability that each known customer raises another ticket within two weeks."""
    return score_returns(read_table(spark, data_dir, "tickets"), cutoff)
