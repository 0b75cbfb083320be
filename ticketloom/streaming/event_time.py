"""Event-time validation shared by jobs that group messages by creation time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import first_match
from ticketloom.functions.times import DAY, micros, micros_between
from ticketloom.operators.enrichment import route, with_created_time
from ticketloom.operators.validation import filter_valid, decode_and_validate

# Maximum difference from the message's arrival time before a creation time is considered unreliable.
CLOCK_TOLERANCE = DAY


def with_time_fault(messages: DataFrame) -> DataFrame:
    """Return valid, routed messages with `created_time` and `time_fault` (unreadable, late, future or null).

    Each message is checked against its own arrival time, so the result does not depend on batch boundaries.
    """
    delay_micros = micros_between("created_time", "msg_timestamp")
    fault_conditions = {
        "unreadable": delay_micros.isNull(),
        "late": delay_micros > micros(CLOCK_TOLERANCE),
        "future": delay_micros < -micros(CLOCK_TOLERANCE),
    }
    return with_created_time(
        route(filter_valid(decode_and_validate(messages)))
    ).withColumn("time_fault", first_match(fault_conditions))


def filter_timely_messages(messages: DataFrame) -> DataFrame:
    """Return valid, routed messages whose `created_time` is within `CLOCK_TOLERANCE` of their arrival time."""
    return with_time_fault(messages).filter(F.col("time_fault").isNull())
