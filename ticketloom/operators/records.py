"""Serialize and deserialize the keyed JSON records of the ticket topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import with_pushdown_barrier
from ticketloom.functions.payloads import null_if_corrupt, parse_fields
from ticketloom.model import TICKET_FIELDS

RECORD_SCHEMA = "key binary, value binary"


def decode(
    rows: DataFrame,
    payload_col: str = "msg_value",
    fields: Sequence[str] = TICKET_FIELDS,
) -> DataFrame:
    """Parse the JSON in `payload_col` and add the ticket `fields` and an `is_object` flag.

    No rows are dropped. A payload that is not a JSON object yields null fields and a false `is_object`. Non-string
    values are returned as JSON text. Each payload is parsed once, regardless of downstream filters.
    """
    parsed = F.col("_parsed")
    return (
        rows.withColumn("_parsed", parse_fields(payload_col, fields))
        .withColumn("_parsed", with_pushdown_barrier(null_if_corrupt(parsed)))
        .withColumns(
            {**{name: parsed[name] for name in fields}, "is_object": parsed.isNotNull()}
        )
        .drop("_parsed")
    )


def encode(tickets: DataFrame) -> DataFrame:
    """Serialize each ticket with its id as `key` (null if missing or empty) and all six fields as a JSON `value`."""
    return tickets.select(
        F.nullif("ticket_id", F.lit("")).cast("binary").alias("key"),
        F.to_json(F.struct(*TICKET_FIELDS), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value"),
    )
