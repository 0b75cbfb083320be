"""Stream processing and analytics for customer-support tickets on Apache Spark."""

from ticketloom.model import ROUTING, SLA_HOURS, TICKET_SCHEMA, Lookup
from ticketloom.operators.enrichment import enrich
from ticketloom.operators.records import decode, encode
from ticketloom.operators.validation import validate
from ticketloom.operators.volume import count_tickets

__all__ = [
    "ROUTING",
    "SLA_HOURS",
    "TICKET_SCHEMA",
    "Lookup",
    "count_tickets",
    "decode",
    "encode",
    "enrich",
    "validate",
]
