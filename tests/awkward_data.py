"""Generate a small edge-case dataset. All data, including the malformed payloads, is synthetic.

Timestamps fall on a coarse grid with up to one microsecond of jitter, so ties and exact boundaries are common.
They cluster around midnights, the start of daylight saving time and the queries' default dates. The data is
skewed, with a third of the rows belonging to one customer, and arrival order differs from offset order.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from tests.support import (
    UNITS,
    append_parquet_file,
    make_device_log,
    make_device_reading,
    make_message,
    ticket,
)
from ticketloom.model import PRIORITIES, REQUEST_TYPES, TICKET_FIELDS

_ANCHOR_TIMESTAMPS = [
    datetime(2026, month, day, hour, tzinfo=UTC)
    for month, day, hour in [
        (3, 16, 0),
        (3, 27, 17),
        (3, 30, 0),
        (4, 1, 0),
        (4, 6, 0),
        (4, 13, 0),
        (4, 15, 12),
    ]
]
_LONG_TEXT = "x" * 9000 + " fini"
_EDGE_CASE_VALUES = {
    "ticket_id": [
        None,
        "",
        " TCK-00000001",
        "tck-0000000a",
        "0000000b",
        "TCK-",
        "TCK-😀",
        "TCK-\ufffd",
    ],
    "customer_id": [
        None,
        "",
        "1000",
        " cust-1000 ",
        "1000\n",
        "CUST-😀",
        "CUST-\ufffd",
    ],
    "created_at": [
        None,
        "",
        "hier",
        "2026-02-30T10:00:00Z",
        "2026-04-06T10:00:00",
        "2026-04-06T10:00:00Z\n",
        "2026-04-06T24:00:00Z",
        "2026-04-06T10:00:00+18:01",
        "1969-12-31T23:59:59.999999Z",
        "2031-01-01T00:00:00.5+18:00",
    ],
    "request": [
        None,
        "",
        " ",
        "\t\r\n",
        'un "mot" \\ 😀\u2028',
        "e\u0301te\u0301 été\u00a0ÉTÉS",
        _LONG_TEXT,
    ],
    "request_type": [
        None,
        "",
        "bug",
        " BILLING ",
        "general",
        "GÉNÉRAL",
        "null",
        "\tBUG",
    ],
    "priority": [None, "", "urgent", "Low", "HIGH ", "CRITICAL"],
}
_REQUEST_TEMPLATES = [
    "Panne du poste {n}.",
    "FACTURE  {n}\nen double",
    "Écran figé",
    "Suite de {a}{n}",
    "Voir {a} et {b}",
]
_MALFORMED_PAYLOADS = [
    b"",
    b"  ",
    b"null",
    b"17",
    b"{}",
    b"[]",
    b'[{"ticket_id": "TCK-00000001"}]',
    b'{"ticket_id": "TCK-00000001", "request": "coup',
    b'{"ticket_id": "TCK-00000001", "request": "\\q}',
    b'{"ticket_id": 7, "Priority": "HIGH", "request": {"form": [1, 2]}, "priority": true, "": "12"}',
    b'{"a/b": 1.5, "it\'s": "{", "sizes": [], "request": "fin :", "customer_id": "null"}',
]


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write all tables. Each incremental table is split across three files, with rows in random order."""
    rng = Random(seed)
    timestamped_tickets = [_generate_ticket(rng) for _ in range(900)]
    timestamped_tickets += (
        rng.choices(timestamped_tickets, k=120)
        + [(_ANCHOR_TIMESTAMPS[0], dict.fromkeys(TICKET_FIELDS))] * 2
    )
    timestamped_tickets += [
        (ts, row | {"priority": "HIGH"})
        for ts, row in rng.choices(timestamped_tickets, k=40)
    ]
    tickets = [row for _, row in timestamped_tickets]
    tables = {
        "tickets": tickets[30:],
        "ticket_messages": _generate_messages(rng, timestamped_tickets[:-30]),
        "ticket_files": _generate_export_lines(rng, tickets),
        "events": _generate_events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_parquet_file(data_dir, name, rows[part::3])

    append_parquet_file(
        data_dir,
        "routing_rules",
        _generate_rules(rng, "request_type", REQUEST_TYPES, "target_team", "ABC"),
    )
    append_parquet_file(
        data_dir,
        "sla_rules",
        _generate_rules(rng, "priority", PRIORITIES, "target_hours", [1, 6, 72]),
    )
    samples = [
        ("BUG", "Écran figé"),
        ("BUG", "Total faux"),
        ("GENERAL", ""),
        ("BILLING", " "),
        ("bug", "Non"),
    ]
    rows = (
        dict(sample_id=i, request_type=request_type, request=text)
        for i, (request_type, text) in enumerate(samples)
    )
    append_parquet_file(data_dir, "request_samples", rows)

    append_parquet_file(data_dir, "sensor_units", UNITS)
    device_events = _generate_device_events(rng)
    for part in range(3):
        append_parquet_file(data_dir, "sensor_events", device_events[part::3])


def _time(rng: Random) -> datetime:
    return rng.choice(_ANCHOR_TIMESTAMPS) + timedelta(
        days=rng.choice([0, 0, 0, 0, -1, 1]),
        minutes=15 * rng.randint(-8, 8),
        microseconds=rng.choice([0, 0, 0, -1, 1]),
    )


def _generate_ticket(rng: Random) -> tuple[datetime, dict]:
    created_at = _time(rng)
    referenced_ids = {
        placeholder: f"TCK-{rng.randrange(700):08X}" for placeholder in "ab"
    }
    row = ticket(
        rng.randrange(700),
        created_at.astimezone(
            timezone(timedelta(minutes=rng.choice([0, 0, 120, -210])))
        ),
        customer_id=f"CUST-{1000 if rng.random() < 1 / 3 else rng.randint(1001, 1060)}",
        request=rng.choice(_REQUEST_TEMPLATES).format(
            n=rng.randrange(99), **referenced_ids
        ),
        request_type=rng.choice(REQUEST_TYPES + ("BUG",) * 3),
        priority=rng.choice(PRIORITIES),
    )
    return created_at, row | {
        field: rng.choice(values)
        for field, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.05
    }


def _generate_messages(
    rng: Random, timestamped_tickets: list[tuple[datetime, dict]]
) -> list[dict]:
    delays = [
        timedelta(minutes=minutes)
        for minutes in [0] * 8 + [1, 10, 60, 1440, 1441, -5, -6, -1440, -1441]
    ]
    arrivals = [
        (ts.replace(microsecond=0) + rng.choice(delays), row)
        for ts, row in timestamped_tickets
    ]
    arrivals += [
        (_time(rng).replace(microsecond=0), payload)
        for payload in _MALFORMED_PAYLOADS + [None] * 60
    ]
    arrivals.sort(
        key=lambda arrival: arrival[0] + timedelta(minutes=rng.randint(0, 40))
    )
    offsets = {0: 0, 1: 2**31, 7: 2**40}
    rows = []
    for arrival_time, payload in arrivals:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 20 + [2, 500_000])
        row = make_message(
            offsets[partition], payload, arrival_time, msg_partition=partition
        )
        if payload is None or rng.random() < 0.05:
            row["msg_key"] = rng.choice(
                [None, b"", *[f"TCK-{rng.randrange(700):08X}".encode()] * 4]
            )
        rows.append(row)
    return rows


def _generate_export_lines(rng: Random, tickets: list[dict]) -> list[dict]:
    json_lines = [
        json.dumps(row | rng.choice([{}, {}, {"priority": "URGENT"}]))
        for row in tickets[:150]
    ]
    json_lines += [payload.decode() for payload in _MALFORMED_PAYLOADS] + [" \t"]
    files = {
        f"export_{i}.jsonl": rng.choices(json_lines, k=n_lines)
        for i, n_lines in enumerate([1, 200, 90])
    }
    files |= {
        "export_3.jsonl": files["export_2.jsonl"],
        "export_4.jsonl": files["export_2.jsonl"][::-1],
    }
    return [
        dict(file_name=name, line_no=line_no, line_text=text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_events(rng: Random) -> list[dict]:
    rows = [
        dict(
            event_id=rng.randrange(250),
            ts=_time(rng) if rng.random() < 0.95 else None,
            user_id=rng.choice([None, *range(15)]),
            event_type=rng.choice(["heat"] * 5 + ["error", " heat ", " ", None]),
            value=rng.choice([None, float("nan"), float("-inf"), *range(-3, 20)]),
            props=rng.choice(['{"k": 1}', "{", None]),
        )
        for _ in range(300)
    ]
    return rows + rows[:40]


def _generate_device_events(rng: Random) -> list[dict]:
    edge_cases = {
        "device_id": [None],
        "event_time": [None],
        "event_kind": [None, "Reading", "heartbeat"],
        "unit": [None, "K", "K", "bar"],
        "raw_value": [None, float("nan"), float("inf"), -999.0, -40.0, 120.0],
        "log_level": [None, "DEBUG"],
    }
    rows = []
    for _ in range(1200):
        device_id = rng.choice([1, 1, 1, 2, 2, 3])
        ts = _time(rng)
        overrides = rng.choice([{}, {}, {"quantity": "pressure", "unit": "bar"}])
        reading = make_device_reading(
            round(rng.gauss(20, 1), 2), ts, device_id=device_id, **overrides
        )
        row = rng.choice(
            [reading] * 9
            + [make_device_log(rng.choice(["ERROR", "INFO"]), ts, device_id=device_id)]
        )
        rows.append(
            row
            | {
                field: rng.choice(values)
                for field, values in edge_cases.items()
                if rng.random() < 0.03
            }
        )
    rows += rng.choices(rows, k=150)
    return [row | {"record_id": record_id} for record_id, row in enumerate(rows)]


def _generate_rules(
    rng: Random,
    key_col: str,
    valid_keys: tuple[str, ...],
    target_col: str,
    target_values: str | list,
) -> list[dict]:
    return [
        {
            "rule_id": rule_id,
            key_col: rng.choice([*valid_keys[1:], valid_keys[0].lower()]),
            target_col: rng.choice(target_values),
            "valid_from": rng.choice(
                [*_ANCHOR_TIMESTAMPS[::2], datetime(2040, 1, 1, tzinfo=UTC)]
            ),
        }
        for rule_id in rng.sample(range(100), 25)
    ]
