"""Tests for WARC round trips, and for derived records against hand-computed values. All responses are synthetic."""

import gzip
import json
import zlib
from hashlib import sha256

import pytest

from tests.llm.support import table
from tests.support import assert_same_rows
from ticketloom.llm.warc import (
    build_record,
    digest_matches,
    compute_digest,
    parse_record,
    read_warc,
    write_warc,
)
from ticketloom.llm.warc_derivatives import derive_records

SAMPLE_HTML = '<title>Caf&eacute;</title><script>x("<p>")</script><p>One  <a href="/a?b=1&amp;c">link</a>.<p>Twö'


def make_response_record(payload, *headers, stated=()):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2026-03-02T09:00:00Z",
    }
    return build_record(
        [*fields.items(), ("WARC-Target-URI", "https://a.example/"), *stated], block
    )


def collect_derived_records(spark, records, **options):
    records_df = table(
        spark,
        ((n, record, "own") for n, record in enumerate(records)),
        "n long, record binary, problem string",
    )
    return derive_records(records_df, ["n"], **options).collect()


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    payload_digest = f"sha256:{sha256(SAMPLE_HTML.encode()).hexdigest()}"
    source = make_response_record(
        SAMPLE_HTML.encode(),
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
        stated=[("WARC-Payload-Digest", payload_digest)],
    )
    rows = collect_derived_records(spark, [source, source])
    metadata, conversion = (parse_record(row.record) for row in rows[:2])
    metadata_body = json.loads(metadata.body)
    original = parse_record(source)

    assert [row[1:] for row in rows[:2]] == [row[1:] for row in rows[2:]]
    assert conversion.body.decode() == "Café\nOne link.\nTwö"
    assert metadata_body["warc_headers"] == [list(field) for field in original.fields]
    assert metadata_body["http_headers"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert (metadata_body["title"], metadata_body["links"]) == (
        "Café",
        [{"element": "a", "url": "/a?b=1&c"}],
    )
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == rows[1].record_id
        != rows[0].record_id
    )
    for row, record in zip(rows, (metadata, conversion), strict=False):
        fields = record.by_name()
        assert (fields["warc-type"], fields["warc-record-id"]) == (
            row.warc_type,
            row.record_id,
        )
        assert (fields["warc-refers-to"], fields["warc-date"]) == (
            "<urn:test:1>",
            "2026-03-02T09:00:00Z",
        )
        assert (
            fields["warc-source-payload-digest"]
            == row.source_payload_digest
            == payload_digest
        )
        assert (
            fields["warc-source-block-digest"]
            == original.by_name()["warc-block-digest"]
        )
        assert row.source_intact and digest_matches(
            fields["warc-block-digest"], record.body
        )


def test_payloads_are_decompressed_and_decoded(spark):
    gzipped = gzip.compress("<p>é".encode())
    chunked_body = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = [
        (
            make_response_record(
                chunked_body, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
            "é",
        ),
        (make_response_record(b"<p>joined", "Transfer-Encoding: chunked"), "joined"),
        (
            make_response_record(gzipped + gzipped + b"\r\n", "Content-Encoding: gzip"),
            "é\né",
        ),
        (
            make_response_record(
                zlib.compress(b"announced"), "Content-Encoding: deflate"
            ),
            "announced",
        ),
        (
            make_response_record(
                zlib.compress(b"bare", wbits=-zlib.MAX_WBITS),
                "Content-Encoding: deflate",
            ),
            "bare",
        ),
        (make_response_record(b"", "Content-Encoding: gzip"), ""),
        (
            make_response_record(
                "<p>é".encode("utf-16"), "Content-Type: text/html; charset=utf-8"
            ),
            "é",
        ),
        (
            make_response_record(
                b"\x93so\x94", "Content-Type: text/html; charset=latin1"
            ),
            "“so”",
        ),
        (
            make_response_record(
                b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"
            ),
            "é",
        ),
        (make_response_record(b'<meta charset="cp1252">\x80'), "€"),
        (
            make_response_record(b"\xff", "Content-Type: text/html; charset=made-up"),
            "\ufffd",
        ),
        (make_response_record(b"<b>  kept", "Content-Type: text/plain"), "<b>  kept"),
        (make_response_record(b""), ""),
        (make_response_record(b"<p>word" * 100_000), "\n".join(["word"] * 100_000)),
    ]
    rows = collect_derived_records(spark, [record for record, _ in cases])
    texts = [
        parse_record(row.record).body.decode()
        for row in rows
        if row.warc_type == "conversion"
    ]
    assert texts == [text for _, text in cases]


def test_corrupt_and_unsupported_records_are_reported_or_skipped(spark):
    # All records except the request and the image are intentionally invalid.
    records = [
        None,
        b"junk",
        make_response_record(b"cut short")[:-3],
        build_record([("WARC-Type", "request")], b"GET /"),
        make_response_record(
            b"\x89PNG",
            "Content-Type: image/png",
            stated=[("WARC-Payload-Digest", compute_digest(b"other"))],
        ),
        make_response_record(b"?", "Content-Encoding: br"),
        make_response_record(gzip.compress(b" " * 2000), "Content-Encoding: gzip"),
        make_response_record(
            gzip.compress(SAMPLE_HTML.encode())[:-20], "Content-Encoding: gzip"
        ),
    ]
    rows = collect_derived_records(spark, records, max_payload_bytes=1000)
    assert [(row.n, row.warc_type, row.source_intact, row.problem) for row in rows] == [
        (0, None, None, "not a WARC record"),
        (1, None, None, "not a WARC record"),
        (2, None, None, "truncated record"),
        (4, "metadata", False, None),
        (5, "metadata", True, "unsupported content encoding br"),
        (6, "metadata", True, "payload unpacks to more than 1000 bytes"),
        (7, "metadata", True, "truncated payload"),
    ]
    assert collect_derived_records(spark, []) == []


@pytest.mark.parametrize("compressed", [False, True])
def test_warc_round_trip_preserves_record_bytes(spark, tmp_path, compressed):
    records = [
        make_response_record(bytes(range(256))),
        make_response_record(b"\r\n\r\n" + make_response_record(b"nested")),
        build_record([], b""),
    ]
    write_warc(
        table(spark, zip([*records, None]), "record binary"),
        str(tmp_path / "out"),
        compressed=compressed,
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path / "out")).select("record"), zip(records)
    )


def test_multi_member_gzip_archive_is_read_up_to_truncation(spark, tmp_path):
    records = [
        make_response_record(b"one"),
        make_response_record(b"two"),
        make_response_record(bytes(range(256))),
    ]
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)[:-60]
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_no", "record"),
        enumerate([*records[:2], None]),
    )
