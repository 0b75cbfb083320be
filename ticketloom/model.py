"""Ticket schemas, allowed field values, and the default routing and SLA policy."""

from collections.abc import Mapping
from dataclasses import dataclass

# A raw ticket has six string fields, stored exactly as the producer sent them.
TICKET_FIELDS = (
    "ticket_id",
    "customer_id",
    "created_at",
    "request",
    "request_type",
    "priority",
)
TICKET_SCHEMA = ", ".join(f"{name} string" for name in TICKET_FIELDS)

# Routed tickets add the team and SLA; enriched tickets also add the processing timestamp.
ROUTED_FIELDS = (*TICKET_FIELDS, "support_team", "sla_hours")
ROUTED_SCHEMA = f"{TICKET_SCHEMA}, support_team string, sla_hours int"
ENRICHED_FIELDS = (*ROUTED_FIELDS, "processed_at")
ENRICHED_SCHEMA = f"{ROUTED_SCHEMA}, processed_at timestamp"

# A message consumed from the ticket topic, uniquely identified by its partition and offset.
POSITION_FIELDS = ("msg_partition", "msg_offset")
POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_timestamp timestamp, msg_key binary, msg_value binary"
)

# The producer contract: ID prefixes, request types, and priorities from lowest to highest.
TICKET_PREFIX = "TCK-"
CUSTOMER_PREFIX = "CUST-"
REQUEST_TYPES = ("TECHNICAL", "BILLING", "BUG", "FEATURE_REQUEST", "GENERAL")
PRIORITIES = ("LOW", "MEDIUM", "HIGH", "URGENT")


@dataclass(frozen=True)
class Lookup:
    """An exact, case-sensitive mapping with a default for unmatched or null keys."""

    entries: Mapping[str, str | int]
    default: str | int


# The default policy: the team for each request type, and the SLA hours for each priority.
ROUTING = Lookup(
    {
        "TECHNICAL": "TechSupport_Tier2",
        "BILLING": "Finance_Ops",
        "BUG": "DevOps_Squad",
        "FEATURE_REQUEST": "Product_Team",
    },
    default="Helpdesk_Tier1",
)
SLA_HOURS = Lookup({"URGENT": 2, "HIGH": 6, "MEDIUM": 24}, default=48)

TEAMS = (*ROUTING.entries.values(), ROUTING.default)
MAX_SLA_HOURS = max(*SLA_HOURS.entries.values(), SLA_HOURS.default)
