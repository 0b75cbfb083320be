"""Tests for team routing, SLAs, ticket counts and timestamp parsing."""

from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import MONDAY, assert_same_rows, create_df, ticket
from ticketloom import TICKET_SCHEMA, Lookup, count_tickets, enrich
from ticketloom.functions.office_hours import OfficeHours
from ticketloom.functions.times import format_instant, parse_instant
from ticketloom.model import ENRICHED_FIELDS, TICKET_FIELDS
from ticketloom.operators.sla import with_business_hours_deadline
from ticketloom.plans.ingest import enrich_tickets
from ticketloom.sources.tables import read_table

TEAM_BY_TYPE = {
    "TECHNICAL": "TechSupport_Tier2",
    "BILLING": "Finance_Ops",
    "BUG": "DevOps_Squad",
    "FEATURE_REQUEST": "Product_Team",
    **dict.fromkeys(["GENERAL", "bug", "BUG ", "OTHER", "", None], "Helpdesk_Tier1"),
}
HOURS_BY_PRIORITY = {
    "URGENT": 2,
    "HIGH": 6,
    "MEDIUM": 24,
    **dict.fromkeys(["LOW", "urgent", "", None], 48),
}


def test_enrich_assigns_team_and_sla_for_every_type_and_priority(spark):
    pairs = list(product(TEAM_BY_TYPE, HOURS_BY_PRIORITY))
    tickets = spark.createDataFrame(
        [
            ticket(request_type=request_type, priority=priority)
            for request_type, priority in pairs
        ],
        TICKET_SCHEMA,
    )
    assert_same_rows(
        enrich(tickets).select("request_type", "priority", "support_team", "sla_hours"),
        [
            (
                request_type,
                priority,
                TEAM_BY_TYPE[request_type],
                HOURS_BY_PRIORITY[priority],
            )
            for request_type, priority in pairs
        ],
    )


def test_enrich_accepts_custom_lookups_and_processing_time(spark):
    row = enrich(
        create_df(spark, [ticket()]),
        Lookup({"TECHNICAL": "Night"}, "Day"),
        Lookup({}, 5),
        MONDAY,
    ).first()
    assert (row.support_team, row.sla_hours, row.processed_at.astimezone(UTC)) == (
        "Night",
        5,
        MONDAY,
    )


def test_enrichment_preserves_all_rows_and_sets_processed_at_to_run_time(
    spark, awkward_data
):
    enriched = enrich_tickets(spark, awkward_data)
    assert tuple(enriched.columns) == ENRICHED_FIELDS
    assert_same_rows(
        enriched.select(*TICKET_FIELDS), read_table(spark, awkward_data, "tickets")
    )
    (processed_at,) = {row.processed_at for row in enriched.collect()}
    assert abs(processed_at - datetime.now()) < timedelta(minutes=5)


def test_count_tickets_counts_non_null_ids(spark):
    rows = [
        ticket(1, priority="HIGH"),
        ticket(1, priority="HIGH"),
        ticket(ticket_id="", request_type="BILLING"),
        dict.fromkeys(TICKET_FIELDS),
    ]
    assert_same_rows(
        count_tickets(enrich(create_df(spark, rows))),
        [
            ("TECHNICAL", "HIGH", "TechSupport_Tier2", 2),
            ("BILLING", "LOW", "Finance_Ops", 1),
            (None, None, "Helpdesk_Tier1", 0),
        ],
    )


def test_parse_instant_accepts_only_complete_valid_timestamps_with_utc_offset(spark):
    valid_cases = {
        "2026-03-02T09:15:04Z": "2026-03-02T09:15:04.000000+00:00",
        "2026-03-02T09:15:04.5-03:30": "2026-03-02T12:45:04.500000+00:00",
        "2024-02-29T00:00:00.000001+18:00": "2024-02-28T06:00:00.000001+00:00",
        "1969-12-31T23:59:59.999999-00:00": "1969-12-31T23:59:59.999999+00:00",
        "0001-01-01T00:00:00Z": "0001-01-01T00:00:00.000000+00:00",
    }
    invalid_cases = [
        None,
        "",
        " 2026-03-02T09:15:04Z",
        "2026-03-02T09:15:04Z\n",
        "2026-03-02t09:15:04z",
        "2026-03-02 09:15:04Z",
        "2026-03-02T09:15:04",
        "2026-03-02T09:15Z",
        "2026-03-02T09:15:04.Z",
        "2026-03-02T09:15:04.1234567Z",
        "2026-02-29T09:15:04Z",
        "2026-03-02T24:00:00Z",
        "2026-03-02T23:59:60Z",
        "2026-03-02T09:15:04+18:01",
        "2026-03-02T09:15:04+01:60",
        "2026-03-02T09:15:04+0100",
        "٢٠٢٦-03-02T09:15:04Z",
    ]
    expected = valid_cases | dict.fromkeys(invalid_cases)
    tickets = create_df(spark, [ticket(created_at=text) for text in expected])
    assert_same_rows(
        tickets.select("created_at", format_instant(parse_instant("created_at"))),
        expected.items(),
    )


@pytest.mark.parametrize(
    ("created_at", "priority", "clock_start", "due_at"),
    [
        (
            "2026-03-02T16:00:00+01:00",
            "URGENT",
            "2026-03-02T16:00+01:00",
            "2026-03-02T18:00+01:00",
        ),
        (
            "2026-03-02T16:00:01+01:00",
            "URGENT",
            "2026-03-02T16:00:01+01:00",
            "2026-03-03T08:00:01+01:00",
        ),
        (
            "2026-03-02T18:00:00+01:00",
            "HIGH",
            "2026-03-03T08:00+01:00",
            "2026-03-03T14:00+01:00",
        ),
        (
            "2026-03-02T03:00:00+01:00",
            "LOW",
            "2026-03-02T08:00+01:00",
            "2026-03-06T16:00+01:00",
        ),
        (
            "2026-03-27T17:00:00+01:00",
            "URGENT",
            "2026-03-27T17:00+01:00",
            "2026-03-30T09:00+02:00",
        ),
        (
            "2026-10-24T12:00:00+02:00",
            "MEDIUM",
            "2026-10-26T08:00+01:00",
            "2026-10-28T12:00+01:00",
        ),
    ],
)
def test_business_hours_deadlines_skip_nights_and_weekends(
    spark, created_at, priority, clock_start, due_at
):
    tickets = with_business_hours_deadline(
        create_df(spark, [ticket(created_at=created_at, priority=priority)])
    )
    actual = tickets.select(
        F.unix_seconds("clock_start"), F.unix_seconds("due_at")
    ).first()
    assert list(actual) == [
        datetime.fromisoformat(text).timestamp() for text in (clock_start, due_at)
    ]


def test_office_hours_rejects_opening_after_closing():
    with pytest.raises(ValueError, match="open before"):
        OfficeHours(opens=timedelta(hours=22), closes=timedelta(hours=6))
