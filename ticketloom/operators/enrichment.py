"""Row-level ticket enrichment: support team, SLA, and creation, due and processing timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import with_pushdown_barrier, map_lookup
from ticketloom.functions.times import (
    HOUR,
    may_be_in_time_range,
    parse_instant,
    shift_timestamp,
    utc_date,
)
from ticketloom.model import ROUTING, SLA_HOURS, Lookup


def route(
    tickets: DataFrame, routing: Lookup = ROUTING, sla: Lookup = SLA_HOURS
) -> DataFrame:
    """Add `support_team` from the request type and `sla_hours` from the priority."""
    return tickets.withColumns(
        {
            "support_team": map_lookup(routing, "request_type"),
            "sla_hours": map_lookup(sla, "priority"),
        }
    )


def with_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `processed_at`, using `now` if given and the query or micro-batch timestamp otherwise."""
    return df.withColumn(
        "processed_at", F.current_timestamp() if now is None else F.lit(now)
    )


def enrich(
    tickets: DataFrame,
    routing: Lookup = ROUTING,
    sla: Lookup = SLA_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Add non-null `support_team`, `sla_hours` and `processed_at` columns without dropping any rows."""
    return with_processed_at(route(tickets, routing, sla), now)


def with_created_time(tickets: DataFrame) -> DataFrame:
    """Add `created_time` and its UTC `created_date`; both are null if `created_at` cannot be parsed."""
    timestamped = tickets.withColumn(
        "created_time", with_pushdown_barrier(parse_instant("created_at"))
    )
    return timestamped.withColumn("created_date", utc_date("created_time"))


def with_deadline(tickets: DataFrame) -> DataFrame:
    """Add the team, SLA, creation time and `due_at`, the SLA deadline based on elapsed hours."""
    timestamped = with_created_time(route(tickets))
    return timestamped.withColumn(
        "due_at", shift_timestamp("created_time", HOUR, F.col("sla_hours"))
    )


def filter_timestamped_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets with a parseable creation time, including the columns added by `with_deadline`."""
    return with_deadline(tickets).filter(F.col("created_time").isNotNull())


def filter_created_between(
    tickets: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows of `filter_timestamped_tickets` created between `start` and `end`, inclusive."""
    candidates = tickets.filter(may_be_in_time_range("created_at", start, end))
    return with_deadline(candidates).filter(
        F.col("created_time").between(F.lit(start), F.lit(end))
    )
