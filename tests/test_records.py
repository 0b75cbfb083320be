"""Payload decoding, encoding and validation. The corrupt payloads are synthetic test data."""

import json
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, create_df, make_message, ticket
from ticketloom import decode, encode, validate
from ticketloom.functions.columns import digest
from ticketloom.model import TICKET_FIELDS
from ticketloom.operators.quality import detect_schema_drift
from ticketloom.operators.validation import repair, decode_and_validate
from ticketloom.plans.ingest import publish_tickets
from ticketloom.sources.tables import read_table

NON_OBJECT_PAYLOADS = [
    b" ",
    b"nope",
    b"42",
    b"null",
    b'"text"',
    b'[{"request": "x"}]',
    b'{"request": "x", "priority":',
    b'{"request": "x",}',
    b'{"request": "x", "priority": "\\q}',
    b'{"request": "x", "other": NaN}',
    b"\x00\xfe\xff",
]
REQUEST_BY_PAYLOAD = {
    b'{"request": "\\u00e9\\n", "other": 1}': "é\n",
    b'{"request": ""}': "",
    b'{"request": null}': None,
    b'{"Request": "x", "device": {"request": "y"}}': None,
    b"{}": None,
    b'{"request": 12}': "12",
    b'{"request": true}': "true",
    b'{"request": {"n": [1, 2]}}': '{"n":[1,2]}',
    b'{"request": "x", "request": "y"}': "y",
    b"{'request': 'x'}": "x",
    b'{"request": "x"} tail': "x",
    b'{"request": "a\xffb"}': "a\ufffdb",
    b'{"request": "x", "_unparsed": "y"}': "x",
}


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        "ticket_messages",
    )


def test_decode_parses_json_objects_leniently(spark):
    decoded_df = decode(create_messages_df(spark, REQUEST_BY_PAYLOAD)).filter(
        "is_object"
    )
    assert_same_rows(
        decoded_df.select("msg_value", "request"), REQUEST_BY_PAYLOAD.items()
    )


def test_decode_returns_one_null_row_per_non_object_payload(spark):
    payloads = [None, b"", *NON_OBJECT_PAYLOADS]
    decoded_df = decode(create_messages_df(spark, payloads)).select(
        "is_object", *TICKET_FIELDS
    )
    assert_same_rows(decoded_df, [(False, *[None] * 6)] * len(payloads))


def test_decoding_field_subset_does_not_change_object_detection(spark):
    messages = create_messages_df(spark, [*NON_OBJECT_PAYLOADS, *REQUEST_BY_PAYLOAD])
    columns = ["msg_offset", "request", "is_object"]
    assert_same_rows(
        decode(messages, fields=["request"]).select(columns),
        decode(messages).select(columns),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(TICKET_FIELDS, st.none() | st.text())),
        min_size=10,
    )
)
def test_encode_decode_round_trip(spark, rows):
    tickets = create_df(spark, rows)
    assert_same_rows(decode(encode(tickets), "value").select(*TICKET_FIELDS), tickets)


def test_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    values = [None, "", "-1", "0", "a", "a:", ":a", "1:a", "a:1:a"]
    pairs = spark.createDataFrame(
        list(product(values, repeat=2)), "first string, second string"
    )
    assert (
        pairs.select(digest("first", "second")).distinct().count() == len(values) ** 2
    )


def test_published_records_are_keyed_by_id_and_serialize_all_fields(
    spark, awkward_data
):
    published_df = publish_tickets(spark, awkward_data)
    assert_same_rows(
        published_df.select(*TICKET_FIELDS), read_table(spark, awkward_data, "tickets")
    )
    for row in published_df.collect():
        assert row.record_key == (row.ticket_id or None)
        assert list(json.loads(row.record_value).items()) == [
            (name, row[name]) for name in TICKET_FIELDS
        ]


def test_reject_reason_is_first_failed_validation_rule(spark):
    cases = [
        (None, "empty_payload"),
        (b"", "empty_payload"),
        *((payload, "malformed_json") for payload in NON_OBJECT_PAYLOADS),
        (b"{}", "missing_field"),
        (ticket(ticket_id="1", created_at=None), "missing_field"),
        (ticket(ticket_id="tck-1", customer_id="1"), "bad_ticket_id"),
        (ticket(customer_id=" CUST-1", request_type="bug"), "bad_customer_id"),
        (ticket(request_type="BUG ", priority=""), "unknown_request_type"),
        (ticket(priority="urgent", request=""), "unknown_priority"),
        (ticket(request=""), "empty_request"),
        (ticket(ticket_id="TCK-", request=" ", created_at="hier"), None),
    ]
    validated_df = decode_and_validate(
        create_messages_df(spark, [payload for payload, _ in cases])
    )
    assert_same_rows(
        validated_df.select("msg_offset", "reject_reason"),
        enumerate(reason for _, reason in cases),
    )


def test_repair_fixes_formatting_errors_and_is_idempotent(spark, awkward_data):
    malformed_ticket = ticket(
        ticket_id=" 0000000a",
        customer_id="1000 ",
        request_type="Technical",
        priority=" low ",
    )
    assert_same_rows(
        validate(repair(create_df(spark, [malformed_ticket]))),
        [(*ticket(10).values(), None)],
    )
    repaired_df = repair(read_table(spark, awkward_data, "tickets"))
    assert_same_rows(repair(repaired_df), repaired_df)


def test_schema_drift_report_accepts_same_lenient_json_as_decode(spark):
    payloads = [
        b'{"a": "12", "b": 12, "c": "[", "d": "null", "e": "", "\\u00e9 ": -1.5e3}',
        b'{"a": 1, "f": {"n": 1, "n": 2}, "a": null} it\'s "the tail',
        b"{'g': 'say \"no\"', 'h': false, 'i': ['\\\\']}",
        b'{"\\"q\\" \\u0022 it\'s": true}',
        *NON_OBJECT_PAYLOADS,
    ]
    types = dict(
        b="number",
        c="string",
        d="string",
        e="string",
        f="object",
        g="string",
        h="boolean",
        i="array",
    )
    expected = [
        ("a", "string"),
        ("a", "null"),
        ("é ", "number"),
        ('"q" " it\'s', "boolean"),
        *types.items(),
    ]
    report = detect_schema_drift(create_messages_df(spark, payloads))
    assert_same_rows(
        report.select("field_name", "json_type", "n_messages"),
        [(*pair, 1) for pair in expected],
    )
