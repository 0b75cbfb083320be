"""Detect tickets that escalate the priority of a customer's recent request."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import shift_timestamp
from ticketloom.model import PRIORITIES
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import time_bucket, with_running_aggregate


def find_escalations(tickets: DataFrame, within: timedelta) -> DataFrame:
    """Find tickets created at most `within` after a lower-priority ticket with the same customer and request type.

    Expects valid tickets with `created_time`. `earlier_time` is the timestamp of the latest lower-priority ticket,
    and `earlier_priority` is the highest lower priority at that time. To avoid a pairwise self-join, a running
    aggregate tracks when each priority was last seen before each distinct timestamp.
    """
    keys = ["customer_id", "request_type"]
    time = F.col("created_time")
    last_seen_cols = {f"last_{priority}": priority for priority in PRIORITIES[:-1]}
    priority_times = tickets.groupBy(*keys, time).agg(
        *(
            F.max(F.when(F.col("priority") == name, time)).alias(name)
            for name in last_seen_cols.values()
        )
    )
    history = (
        with_running_aggregate(
            priority_times,
            keys,
            "created_time",
            time_bucket(time),
            F.max,
            last_seen_cols,
        )
        .filter(F.greatest(*last_seen_cols) >= shift_timestamp(time, -within))
        .select(*keys, time, F.array(*last_seen_cols).alias("_last_seen"))
    )

    priorities = F.lit(list(PRIORITIES))
    lower_priority_times = F.slice(
        "_last_seen",
        1,
        (F.array_position(priorities, F.col("priority")) - 1).cast("int"),
    )
    latest = F.array_max(
        F.transform(
            lower_priority_times,
            lambda ts, rank: F.struct(ts.alias("time"), rank.alias("rank")),
        )
    )
    return (
        join_skewed(
            tickets.filter(F.col("priority") != PRIORITIES[0]),
            history,
            [*keys, "created_time"],
        )
        .withColumns(
            {
                "earlier_time": F.array_max(lower_priority_times),
                "earlier_priority": priorities[latest["rank"]],
            }
        )
        .filter(F.col("earlier_time") >= shift_timestamp(time, -within))
        .drop("_last_seen")
    )
