"""Ticket validation rules and repair of common formatting errors."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import first_match
from ticketloom.functions.text import tidy_code
from ticketloom.model import (
    CUSTOMER_PREFIX,
    PRIORITIES,
    REQUEST_TYPES,
    TICKET_FIELDS,
    TICKET_PREFIX,
)
from ticketloom.operators.records import decode


def _reject_conditions() -> dict[str, Column]:
    return {
        "missing_field": reduce(or_, (F.col(name).isNull() for name in TICKET_FIELDS)),
        "bad_ticket_id": ~F.col("ticket_id").startswith(TICKET_PREFIX),
        "bad_customer_id": ~F.col("customer_id").startswith(CUSTOMER_PREFIX),
        "unknown_request_type": ~F.col("request_type").isin(*REQUEST_TYPES),
        "unknown_priority": ~F.col("priority").isin(*PRIORITIES),
        "empty_request": F.col("request") == "",
    }


def validate(tickets: DataFrame) -> DataFrame:
    """Add `reject_reason`: the first rule that the ticket fails, or null if it is valid.

    In order: missing_field, bad_ticket_id, bad_customer_id, unknown_request_type, unknown_priority and
    empty_request. Checks are case-sensitive and do not trim. The format of `created_at` is not validated.
    """
    return tickets.withColumn("reject_reason", first_match(_reject_conditions()))


def decode_and_validate(df: DataFrame, payload_col: str = "msg_value") -> DataFrame:
    """Decode and validate payloads. The reject reasons empty_payload and malformed_json take precedence."""
    payload_errors = {
        "empty_payload": F.zeroifnull(F.octet_length(payload_col)) == 0,
        "malformed_json": ~F.col("is_object"),
    }
    return decode(df, payload_col).withColumn(
        "reject_reason", first_match(payload_errors | _reject_conditions())
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed `validate` or `decode_and_validate`."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed `validate` or `decode_and_validate`."""
    return validated.filter(F.col("reject_reason").isNotNull())


def repair(tickets: DataFrame) -> DataFrame:
    """Trim and uppercase ids and codes, and add missing id prefixes. Idempotent."""

    def normalize_id(col_name: str, id_pattern: str, prefix: str) -> Column:
        return F.regexp_replace(
            tidy_code(col_name), rf"\A{id_pattern}\z", f"{prefix}$0"
        )

    return tickets.withColumns(
        {
            "ticket_id": normalize_id("ticket_id", "[0-9A-F]{8}", TICKET_PREFIX),
            "customer_id": normalize_id("customer_id", "[0-9]+", CUSTOMER_PREFIX),
            "request_type": tidy_code("request_type"),
            "priority": tidy_code("priority"),
        }
    )
