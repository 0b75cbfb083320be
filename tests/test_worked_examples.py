"""Report tests on small boundary-case datasets, with hand-computed expected results.

Each example returns its input tables and the expected rows. Corrupted payloads are synthetic test data.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_same_rows,
    make_message,
    ticket,
)
from ticketloom.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from ticketloom.model import TEAMS
from ticketloom.plans.catalog import discover_queries

MICROSECOND = timedelta(microseconds=1)
TECH = "TechSupport_Tier2"
BUGS = "DevOps_Squad"
HELP = "Helpdesk_Tier1"
WEEK_1 = date(2026, 3, 2)
WEEK_2 = date(2026, 3, 9)
WEEK_3 = date(2026, 3, 16)
EXAMPLES = {}


def example(build):
    EXAMPLES[build.__name__] = build
    return build


def make_customer_ticket(customer_id, at=MONDAY, number=1, **fields):
    return ticket(number, at, customer_id=customer_id, **fields)


def format_ticket_id(number):
    return f"TCK-{number:08X}"


def make_routing_rule(rule_id, request_type, team, valid_from=MONDAY):
    return dict(
        rule_id=rule_id,
        request_type=request_type,
        target_team=team,
        valid_from=valid_from,
    )


def make_sla_rule(rule_id, priority, hours, valid_from=MONDAY):
    return dict(
        rule_id=rule_id, priority=priority, target_hours=hours, valid_from=valid_from
    )


@example
def customer_concentration():
    rows = [
        make_customer_ticket("z"),
        make_customer_ticket("z"),
        make_customer_ticket("a"),
        make_customer_ticket("B"),
        make_customer_ticket("none", ticket_id=None),
        make_customer_ticket(None),
    ]
    return {"tickets": rows}, [
        ("z", 2, 1, 2, 0.5),
        ("B", 1, 2, 3, 0.75),
        ("a", 1, 3, 4, 1.0),
        ("none", 0, 4, 4, 1.0),
    ]


@example
def customer_profiles():
    times = [MONDAY + seconds * SECOND for seconds in (0, 0, 1, 3, 10, 54_000)]
    rows = [
        make_customer_ticket("A", time, request_type=request_type)
        for time, request_type in zip(times, ["TECHNICAL", "BUG"] * 3, strict=True)
    ]
    rows += [
        make_customer_ticket("", created_at="hier", priority="URGENT"),
        make_customer_ticket("once", priority="urgent"),
    ]
    return {"tickets": rows}, [
        ("A", 6, 0, BUGS, MONDAY, times[-1], 2, 4.5),
        ("", 1, 1, TECH, None, None, 0, None),
        ("once", 1, 0, TECH, MONDAY, MONDAY, 1, None),
    ]


@example
def customer_return_cohorts():
    next_monday = MONDAY.replace(hour=0) + WEEK
    rows = [
        make_customer_ticket("A"),
        make_customer_ticket("A", MONDAY + 2 * WEEK),
        make_customer_ticket("B", next_monday - MICROSECOND),
        make_customer_ticket("C", next_monday),
    ]
    return {"tickets": rows}, [
        (WEEK_1, 0, 2, 2, 1.0),
        (WEEK_1, 2, 2, 1, 0.5),
        (WEEK_2, 0, 1, 1, 1.0),
    ]


@example
def repeat_contacts():
    repeat_at = MONDAY + 168 * HOUR
    rows = [
        make_customer_ticket("A"),
        make_customer_ticket("A"),
        make_customer_ticket("A", repeat_at),
        make_customer_ticket("A", repeat_at + 168 * HOUR + MICROSECOND),
        make_customer_ticket("B", repeat_at),
    ]
    rows.append(make_customer_ticket("A", repeat_at, request_type="BUG"))
    return {"tickets": rows}, [
        (TECH, WEEK_1, 1, 0, 0.0, 0),
        (TECH, WEEK_2, 2, 1, 0.5, 1),
        (TECH, WEEK_3, 1, 0, 0.0, 0),
        (BUGS, WEEK_2, 1, 0, 0.0, 0),
    ]


@example
def team_transitions():
    rows = [
        make_customer_ticket("A"),
        make_customer_ticket("A", request_type="BUG"),
        make_customer_ticket("A", MONDAY + 90 * MINUTE),
        make_customer_ticket("A", MONDAY + DAY, request_type=None),
    ]
    return {"tickets": rows}, [
        (BUGS, TECH, 1, 1.0, 0.0),
        (TECH, TECH, 1, 0.5, 1.5),
        (TECH, HELP, 1, 0.5, 22.5),
    ]


@example
def top_customers_per_team():
    rows = [
        *(make_customer_ticket(customer_id) for customer_id in "abcdefghiZ" * 2),
        make_customer_ticket("é"),
        make_customer_ticket("é", number=2),
    ]
    tied_rows = [
        (TECH, rank, customer_id, 1, 1 / 12)
        for rank, customer_id in enumerate("Zabcdefgh", start=2)
    ]
    return {"tickets": rows}, [(TECH, 1, "é", 2, 2 / 12), *tied_rows]


@example
def arrival_heatmap():
    # Daylight saving time starts in Paris at this instant: 02:00 becomes 03:00.
    dst_start = datetime(2026, 3, 29, 1, tzinfo=UTC)
    rows = [
        make_customer_ticket("A", dst_start - MICROSECOND),
        make_customer_ticket("A", dst_start),
        make_customer_ticket("A", dst_start, priority="URGENT"),
        make_customer_ticket("A", dst_start + 21 * HOUR),
    ]
    nonzero_cells = {
        (TECH, 7, 1): (1, 0, 0.25),
        (TECH, 7, 3): (2, 1, 0.5),
        (TECH, 1, 0): (1, 0, 0.25),
    }
    cells = product(TEAMS, range(1, 8), range(24))
    return {"tickets": rows}, [
        (*cell, *nonzero_cells.get(cell, (0, 0, 0.0 if cell[0] == TECH else None)))
        for cell in cells
    ]


@example
def sla_peak_load():
    starts = [MONDAY + hours * HOUR for hours in (0, 1, 2, 3)]
    rows = [
        *(make_customer_ticket("A", start, priority="URGENT") for start in starts),
        make_customer_ticket("A", MONDAY + 6 * DAY),
    ]
    rows += [make_customer_ticket("A", MONDAY + WEEK)] * 2
    return {"tickets": rows}, [
        (TECH, WEEK_1, 5, 2, starts[1]),
        (TECH, WEEK_2, 2, 3, MONDAY + WEEK),
    ]


@example
def sla_windows_hourly():
    rows = [
        make_customer_ticket("A", priority="URGENT"),
        make_customer_ticket("A", MONDAY + MICROSECOND, priority="URGENT"),
    ]
    rows.append(make_customer_ticket("A", MONDAY - 2 * HOUR, priority="HIGH"))
    counts_by_hour = {
        -2: (1, 0, 0),
        -1: (1, 0, 0),
        0: (2, 1, 0),
        1: (3, 2, 1),
        2: (2, 1, 1),
        3: (1, 0, 1),
    }
    return {"tickets": rows}, [
        (TECH, MONDAY + hours * HOUR, *counts)
        for hours, counts in counts_by_hour.items()
    ]


@example
def team_daily_trend():
    rows = (
        [make_customer_ticket("A")] * 2
        + [make_customer_ticket("A", MONDAY + 6 * DAY)] * 5
        + [make_customer_ticket("A", MONDAY + WEEK)] * 9
    )
    daily_metrics = {
        WEEK_1: (2, 2, 2 / 7, None),
        date(2026, 3, 8): (5, 7, 1.0, None),
        WEEK_2: (9, 16, 2.0, 3.5),
    }
    zero_metrics = (0, 0, 0.0, None)
    return {"tickets": rows}, [
        (team, day, *(daily_metrics[day] if team == TECH else zero_metrics))
        for team in TEAMS
        for day in daily_metrics
    ]


@example
def team_priority_matrix():
    rows = [
        make_customer_ticket("A", priority=priority)
        for priority in ("URGENT", "urgent", None, "HIGH")
    ]
    rows.append(make_customer_ticket("A", request_type="bug"))
    return {"tickets": rows}, [
        (WEEK_1, TECH, 0, 0, 1, 1, 2, 0.8, 26.0),
        (WEEK_1, HELP, 1, 0, 0, 0, 0, 0.2, 48.0),
    ]


@example
def ticket_counts_cube():
    march = date(2026, 3, 1)
    return {
        "tickets": [
            make_customer_ticket("A"),
            make_customer_ticket("A", priority=None, ticket_id=None),
        ]
    }, [
        row
        for grouping_id, month, team in (
            (0, march, TECH),
            (2, march, None),
            (4, None, TECH),
            (6, None, None),
        )
        for row in (
            (grouping_id, month, team, "LOW", 1, 1),
            (grouping_id, month, team, None, 0, 1),
            (grouping_id + 1, month, team, None, 1, 1),
        )
    ]


@example
def volume_spikes():
    # Day 1 is only twice its baseline, day 8's baseline window just includes day 1, and day 16 has no baseline.
    rows = [
        make_customer_ticket(f"C{n % 2}", MONDAY + day * DAY)
        for day, n_tickets in ((0, 3), (1, 6), (8, 13), (16, 50))
        for n in range(n_tickets)
    ]
    return {"tickets": rows}, [(TECH, MONDAY + 8 * DAY, 13, 6, 2)]


@example
def message_key_audit():
    rows = [
        make_message(0, ticket(1)),
        make_message(1, ticket(2), msg_key=None),
        make_message(2, ticket(2), msg_key=b"tck-00000002"),
    ]
    rows += [
        make_message(3, ticket(3)),
        make_message(0, ticket(3), msg_partition=1),
        make_message(4, ticket(ticket_id="")),
    ]
    return {"ticket_messages": rows}, [
        (format_ticket_id(2), 2, 1, 1, 1),
        (format_ticket_id(3), 2, 0, 0, 2),
    ]


@example
def out_of_order_report():
    time_deltas = [
        5 * MINUTE + MICROSECOND,
        5 * MINUTE,
        4 * MINUTE,
        -5 * MINUTE - MICROSECOND,
        5 * MINUTE,
    ]
    rows = [
        make_message(offset, ticket(at=MONDAY + delta))
        for offset, delta in enumerate(time_deltas)
    ]
    late_counts = {0: 2, 1: 1, 10: 1, 60: 0, 1440: 0}
    return {"ticket_messages": rows}, [
        (watermark_minutes, 4, n_late, n_late / 4)
        for watermark_minutes, n_late in late_counts.items()
    ]


@example
def redelivery_delays():
    rows = [
        make_message(n, ticket(), MONDAY + delay)
        for n, delay in enumerate([HOUR + MICROSECOND, 0 * HOUR, MINUTE])
    ]
    missed_counts = {1: 1, 10: 1, 60: 1, 1440: 0, 10080: 0}
    return {"ticket_messages": [*rows, make_message(3, ticket(2))]}, [
        (retention_minutes, 2, n, n / 2)
        for retention_minutes, n in missed_counts.items()
    ]


@example
def sla_lost_in_transit():
    rows = [
        make_message(n, ticket(priority="URGENT"), MONDAY + delay * MINUTE)
        for n, delay in enumerate([-10, 30, 60, 500])
    ]
    return {"ticket_messages": rows}, [(WEEK_1, "URGENT", 4, 2, 1, 0.4375)]


@example
def topic_offset_gaps():
    rows = [
        make_message(5, None),
        make_message(6, b"?", MONDAY + HOUR),
        make_message(9, ticket()),
        make_message(7, None, msg_partition=1),
    ]
    return {"ticket_messages": rows}, [(0, 7, 8, 2, MONDAY + HOUR, MONDAY)]


@example
def topic_partition_summary():
    rows = [
        make_message(4, "é".encode(), MONDAY + HOUR, msg_key=b""),
        make_message(9, None),
        make_message(5, b"abc"),
    ]
    return {"ticket_messages": [*rows, make_message(0, None, msg_partition=7)]}, [
        (0, 3, 4, 9, MONDAY, MONDAY + HOUR, 5, 2, 1.5),
        (7, 1, 0, 0, MONDAY, MONDAY, 0, 1, 0.5),
    ]


@example
def topic_silences():
    times = [MONDAY + minutes * MINUTE for minutes in (0, 10, 10, 20, 21)]
    return {
        "ticket_messages": [
            make_message(offset, None, time) for offset, time in enumerate(times)
        ]
    }, [
        (1, times[0], times[1], 600_000_000, 2),
        (2, times[1], times[3], 600_000_000, 2),
        (3, times[3], times[4], 60_000_000, 1),
    ]


@example
def default_rule_fallbacks():
    rows = [make_customer_ticket("A", request_type=" bug", priority="low")] * 2 + [
        make_customer_ticket(None, request_type="\tBUG", priority=None),
        make_customer_ticket("B"),
    ]
    return {"tickets": rows}, [
        ("request_type", " bug", 2, 1, "BUG", True),
        ("request_type", "\tBUG", 1, 0, None, False),
        ("priority", "low", 2, 1, "LOW", False),
        ("priority", None, 1, 0, None, False),
    ]


@example
def reject_reasons_daily():
    midnight = MONDAY.replace(hour=0)
    rows = [
        make_message(n, payload, midnight)
        for n, payload in enumerate(
            [ticket(), ticket(), b"{", make_customer_ticket("1", priority="P1")]
        )
    ]
    return {"ticket_messages": [*rows, make_message(9, b"", midnight - MICROSECOND)]}, [
        (WEEK_1, "valid", 2, 0.5),
        (WEEK_1, "malformed_json", 1, 0.25),
        (WEEK_1, "bad_customer_id", 1, 0.25),
        (date(2026, 3, 1), "empty_payload", 1, 1.0),
    ]


@example
def resent_export_files():
    files = {"a": "xy", "B": "xy", "c": "yx", "d": "xyx", "e": "xy"}
    lines = [
        dict(file_name=name, line_no=n, line_text=text)
        for name in files
        for n, text in enumerate(files[name], 1)
    ]
    return {"ticket_files": lines}, [("a", "B", 2), ("e", "B", 2)]


@example
def ticket_field_profile():
    rows = [
        make_customer_ticket("a", request="🙂", created_at=None),
        make_customer_ticket("B", request="", created_at=None, priority=None),
    ]
    return {"tickets": rows}, [
        ("ticket_id", 0, 0, 1, 12, 12.0, format_ticket_id(1), 2),
        ("customer_id", 0, 0, 2, 1, 1.0, "B", 1),
        ("created_at", 2, 0, 0, None, None, None, None),
        ("request", 0, 1, 2, 1, 0.5, "", 1),
        ("request_type", 0, 0, 1, 9, 9.0, "TECHNICAL", 2),
        ("priority", 1, 0, 1, 3, 3.0, "LOW", 1),
    ]


@example
def ticket_id_collisions():
    rows = [make_customer_ticket(None)] * 2 + [
        ticket(2),
        ticket(2, priority="HIGH"),
        ticket(3),
        ticket(3),
        make_customer_ticket("B", number=3),
        ticket(4),
    ]
    expected = [
        (format_ticket_id(1), 2, 1, 1, "redelivered"),
        (format_ticket_id(2), 2, 2, 1, "edited"),
        (format_ticket_id(3), 3, 2, 2, "collision"),
    ]
    return {"tickets": rows + [ticket(ticket_id=None)] * 2}, expected


@example
def route_by_rule_table():
    rows = [
        ticket(1, MONDAY - MICROSECOND),
        ticket(2),
        ticket(3, MONDAY + DAY),
        ticket(4, created_at="hier"),
    ]
    rules = [
        make_routing_rule(5, "TECHNICAL", "X"),
        make_routing_rule(7, "TECHNICAL", "Y"),
        make_routing_rule(1, "TECHNICAL", "Z", MONDAY + DAY),
    ]
    assignments = zip(
        rows, [(None, TECH), (7, "Y"), (1, "Z"), (None, TECH)], strict=True
    )
    expected = [
        (row["ticket_id"], row["created_at"], "TECHNICAL", *assignment)
        for row, assignment in assignments
    ]
    return {"tickets": rows, "routing_rules": rules}, expected


@example
def rule_change_impact():
    tables = {
        "tickets": [
            ticket(),
            ticket(priority="HIGH"),
            ticket(request_type="BUG", priority="low"),
        ],
        "routing_rules": [
            make_routing_rule(1, "TECHNICAL", "Future", MONDAY + 999 * DAY),
            make_routing_rule(2, "TECHNICAL", "Now"),
        ],
        "sla_rules": [
            make_sla_rule(1, "LOW", 1),
            make_sla_rule(2, "LOW", 72),
            make_sla_rule(3, "HIGH", 4),
        ],
    }
    return tables, [(TECH, "Future", 2, 1, 1, 22), (BUGS, BUGS, 1, 0, 0, 0)]


@example
def rule_table_audit():
    tables = {
        "tickets": [ticket(), ticket(at=MONDAY - MICROSECOND)],
        "routing_rules": [
            make_routing_rule(1, "TECHNICAL", "Y"),
            make_routing_rule(2, "TECHNICAL", "X"),
            make_routing_rule(3, "TECHNICAL", "Y"),
        ],
        "sla_rules": [make_sla_rule(1, "LOW", 72, MONDAY + MICROSECOND)],
    }
    return tables, [
        ("support_team", 1, "TECHNICAL", "Y", MONDAY, MONDAY, 0, "duplicate"),
        ("support_team", 2, "TECHNICAL", "X", MONDAY, MONDAY, 0, "overruled"),
        ("support_team", 3, "TECHNICAL", "Y", MONDAY, None, 1, "applied"),
        ("sla_hours", 1, "LOW", "72", MONDAY + MICROSECOND, None, 0, "unused"),
    ]


@example
def follow_up_chains():
    rows = [
        ticket(1, request=format_ticket_id(4)),
        ticket(2, request=format_ticket_id(1)),
        ticket(
            3, MONDAY + HOUR, request=f"{format_ticket_id(1)} {format_ticket_id(2)}"
        ),
    ]
    rows.append(
        ticket(
            4,
            MONDAY + 2 * HOUR - MICROSECOND,
            request=f"{format_ticket_id(1)}, {format_ticket_id(3)}0, {format_ticket_id(9)}",
        )
    )
    return {"tickets": rows}, [
        (format_ticket_id(3), format_ticket_id(2), format_ticket_id(2), 1, 3600),
        (format_ticket_id(4), format_ticket_id(3), format_ticket_id(2), 2, 7199),
    ]


@example
def resubmitted_requests():
    rows = [
        ticket(2),
        ticket(1),
        ticket(1, MONDAY + HOUR),
        ticket(3, MONDAY + 15 * HOUR - MICROSECOND),
    ]
    rows.append(ticket(4, MONDAY + 15 * HOUR))
    return {"tickets": rows}, [
        (format_ticket_id(2), "CUST-1000", MONDAY, format_ticket_id(1), 0),
        (
            format_ticket_id(3),
            "CUST-1000",
            MONDAY + 15 * HOUR - MICROSECOND,
            format_ticket_id(1),
            53_999,
        ),
    ]


@example
def ticket_threads():
    mentions = {
        1: format_ticket_id(3),
        2: format_ticket_id(3),
        3: format_ticket_id(1),
        4: f"{format_ticket_id(4)} {format_ticket_id(9)}",
        5: f"{format_ticket_id(1).lower()} {format_ticket_id(9)}",
    }
    rows = [ticket(number, request=text) for number, text in mentions.items()]
    return {"tickets": rows * 2}, [
        *((format_ticket_id(n), format_ticket_id(1), 3) for n in (1, 2, 3)),
        (format_ticket_id(4), format_ticket_id(4), 1),
        (format_ticket_id(5), format_ticket_id(5), 1),
    ]


@example
def top_request_patterns():
    texts = [f" ÉCRAN\t{format_ticket_id(10)}", "écran 42\r\n", "z", "é", " ", None]
    rows = [
        make_customer_ticket(f"C{number}", request=text)
        for number, text in enumerate(texts)
    ]
    return {"tickets": rows}, [
        (TECH, 1, "écran #", 2, 2),
        (TECH, 2, "z", 1, 1),
        (TECH, 3, "é", 1, 1),
    ]


@example
def trending_request_terms():
    previous_week_rows = [ticket(request="badge")] * 5 + [ticket(request="porte")]
    current_week_rows = [
        ticket(at=MONDAY + WEEK, request="Badge, porte, ZONE zone, écran, bip")
    ] * 5
    rows = (
        previous_week_rows
        + current_week_rows
        + [ticket(at=MONDAY + WEEK, request="rare")] * 4
    )
    return {"tickets": rows}, [
        (WEEK_2, 1, "zone", 5, 0, 6.0),
        (WEEK_2, 2, "écran", 5, 0, 6.0),
        (WEEK_2, 3, "porte", 5, 1, 3.0),
    ]


@pytest.mark.parametrize("name", EXAMPLES)
@pytest.mark.side_by_side
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]()
    for table, rows in tables.items():
        append_parquet_file(tmp_path, table, rows)
    expected_tz_naive = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in expected
    )
    assert_same_rows(discover_queries()[name](spark, str(tmp_path)), expected_tz_naive)


@pytest.mark.parametrize(
    ("numbers", "all_unique"), [([1, 2, 3], True), ([1, 2, 1], False), ([], True)]
)
def test_ticket_id_audit_reports_uniqueness(spark, tmp_path, numbers, all_unique):
    append_parquet_file(tmp_path, "tickets", map(ticket, numbers))
    assert (
        discover_queries()["ticket_id_audit"](spark, str(tmp_path)).first().all_unique
        is all_unique
    )
