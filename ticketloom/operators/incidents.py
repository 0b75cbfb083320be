"""Detect incidents: faults reported by many customers in the same time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import HOUR, period_number
from ticketloom.operators.enrichment import with_created_time
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import top_per_key
from ticketloom.operators.subjects import with_clauses
from ticketloom.workspace import materialize

_TICKET_KEYS = ("ticket_id", "customer_id", "created_at")


def find_incidents(
    tickets: DataFrame,
    min_customers: int = 5,
    min_ratio: float = 3,
    min_llr: float = 15,
) -> DataFrame:
    """Return one row per distinct ticket in an incident, with the incident's id, fault, time range and size.

    Each clause of a request, excluding boilerplate, is treated as a subject. An incident is a run of consecutive
    hours in each of which a subject is reported by at least `min_ratio` times the expected number of customers.
    The whole run must have at least `min_customers` distinct customers and a Poisson log-likelihood ratio (LLR)
    of at least `min_llr`; an LLR of 15 occurs by chance less than once in a million runs. A ticket that matches
    several runs is assigned to the one with the highest LLR. Grouping by clause avoids pairwise comparisons.
    """
    distinct_tickets = tickets.select(
        "ticket_id", "customer_id", "created_at", "request", "request_type"
    ).distinct()
    reports = (
        with_clauses(with_created_time(distinct_tickets).drop("created_date"))
        .dropna(subset=["clause", "created_time"])
        .select(F.col("clause").alias("subject"), *_TICKET_KEYS, "created_time")
        .withColumn("hour", period_number("created_time", HOUR))
    )
    run_keys = ["subject", "first_hour"]
    anomalous_hours = materialize(
        _find_anomalous_hours(_count_hourly_reports(reports), min_ratio, min_llr),
        "incident-hours",
    )
    anomalous_reports = join_skewed(reports, anomalous_hours, ["subject", "hour"])
    best_matches = top_per_key(
        anomalous_reports, _TICKET_KEYS, [F.desc("surprise"), "subject"], 1, "choice"
    )
    incident_tickets = materialize(best_matches, "incident-tickets")
    incidents = incident_tickets.groupBy(*run_keys).agg(
        F.min("created_time").alias("started_at"),
        F.max("created_time").alias("ended_at"),
        F.count("*").alias("n_tickets"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    return join_skewed(
        incident_tickets,
        incidents.filter(F.col("n_customers") >= min_customers),
        run_keys,
    ).select(
        F.format_string("INC-%016X", F.xxhash64(*run_keys)).alias("incident_id"),
        F.col("subject").alias("fault"),
        "started_at",
        "ended_at",
        "n_tickets",
        "n_customers",
        "ticket_id",
        "customer_id",
        "created_at",
    )


def _count_hourly_reports(reports: DataFrame) -> DataFrame:
    """Return the observed (`customers`) and `expected` distinct customer counts per subject and hour.

    The baseline is the subject's ratio to all other subjects, measured over all other hours. This accounts
    for nights and weekends, and excludes an incident from its own baseline.
    """
    customers = F.col("customers")
    subject_counts = reports.groupBy("subject", "hour").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    hourly_totals = (
        subject_counts.groupBy("hour")
        .agg(F.sum(customers).alias("in_hour"))
        .withColumn("in_all", F.sum("in_hour").over(Window.partitionBy()))
    )
    other_hours_count = F.sum(customers).over(Window.partitionBy("subject")) - customers
    other_subjects_count = F.col("in_hour") - customers
    background_count = F.col("in_all") - F.col("in_hour") - other_hours_count
    expected = (
        (other_hours_count + 1) / (background_count + 1) * (other_subjects_count + 1)
    )
    return join_skewed(subject_counts, hourly_totals, ["hour"]).select(
        *subject_counts.columns, expected.alias("expected")
    )


def _find_anomalous_hours(
    hourly_counts: DataFrame, min_ratio: float, min_llr: float
) -> DataFrame:
    """Return each `subject` and `hour` in an anomalous run, with the run's `first_hour` and LLR (`surprise`)."""
    run_window = Window.partitionBy("subject", "run_no")
    observed = F.sum("customers").over(run_window)
    expected = F.sum("expected").over(run_window)
    llr = observed * F.ln(observed / expected) - observed + expected
    return (
        hourly_counts.filter(F.col("customers") >= min_ratio * F.col("expected"))
        .withColumn(
            "run_no",
            F.col("hour")
            - F.row_number().over(Window.partitionBy("subject").orderBy("hour")),
        )
        .withColumns({"first_hour": F.min("hour").over(run_window), "surprise": llr})
        .filter(F.col("surprise") >= min_llr)
        .select("subject", "hour", "first_hour", "surprise")
    )
