"""Derive a JSON `metadata` record and a plain-text `conversion` record from each WARC response."""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ticketloom.llm.markup import (
    BLOCK_TAGS,
    MARKUP_PATTERN,
    join_text_blocks,
    parse_attributes,
    unescape_html,
    extract_raw_text,
)
from ticketloom.llm.tasks import map_partitions, get_column_type
from ticketloom.llm.warc import (
    Message,
    build_record,
    digest_matches,
    compute_digest,
    parse_record,
)

_OUTPUT_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, source_payload_digest string, "
    "source_intact boolean, problem string, record binary"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# The attribute that holds the link URL for each HTML element.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Byte order marks, which override any declared charset, and the charsets that browsers decode as Windows-1252.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_WESTERN_CHARSETS = ("ascii", "iso8859-1")
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


def derive_records(
    records: DataFrame, keys: Sequence[str] = (), max_payload_bytes: int = 128 << 20
) -> DataFrame:
    """Build the derived records for each response in the binary `record` column.

    The output has the `keys` columns, then `warc_type`, `record_id`, `refers_to`, `target_uri`,
    `source_payload_digest`, `source_intact` (whether the response matches its declared digests; null if it declares
    none), `problem` and the new `record`. Both records reference the response by ID, URI and date, and the metadata
    references the conversion. The metadata holds the response's WARC and HTTP headers in order, its title and its
    links. IDs are derived deterministically from the source, so reruns produce identical bytes.

    Other record types are skipped. A null or malformed record yields a row with only its keys and `problem`.
    Non-text payloads get no conversion. Payloads that cannot be fully decompressed or would expand beyond
    `max_payload_bytes` get no conversion either, and have `problem` set. An empty page yields an empty conversion,
    rows are not deduplicated, and other columns are ignored.
    """
    schema = ", ".join(
        [*(f"`{key}` {get_column_type(records, key)}" for key in keys), _OUTPUT_SCHEMA]
    )
    return map_partitions(
        records.select(*keys, "record"),
        partial(_derive_partition, max_payload_bytes),
        schema,
    )


def _derive_partition(max_payload_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for *keys, record in rows:
        try:
            source = parse_record(record or b"")
        except ValueError as error:
            yield *keys, None, None, None, None, None, None, str(error), None
        else:
            yield from (
                (*keys, *derived)
                for derived in _build_derived_records(source, max_payload_bytes)
            )


def _build_derived_records(source: Message, max_payload_bytes: int) -> Iterator[tuple]:
    warc_headers = source.by_name()
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    if source.body.startswith(b"HTTP/"):
        response = Message.parse(source.body)
    else:
        response = Message(
            "", [("Content-Type", warc_headers.get("content-type", ""))], source.body
        )
    digest_checks = {
        digest_matches(warc_headers.get("warc-block-digest"), source.body),
        digest_matches(warc_headers.get("warc-payload-digest"), response.body),
    }
    is_intact = None if digest_checks == {None} else False not in digest_checks
    payload_digest = warc_headers.get("warc-payload-digest") or compute_digest(
        response.body
    )
    try:
        (text, page_metadata), problem = (
            _read_payload(response, max_payload_bytes),
            None,
        )
    except (ValueError, zlib.error) as error:
        text, page_metadata, problem = None, {}, str(error)

    metadata = {
        "warc_version": source.first_line,
        "warc_headers": source.fields,
        "http_status_line": response.first_line,
        "http_headers": response.fields,
        "payload_length": len(response.body),
        "payload_digest": payload_digest,
        "digests_match": is_intact,
        **page_metadata,
    }
    blocks = {
        "metadata": ("application/json", json.dumps(metadata, ensure_ascii=False))
    }
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)

    uri = warc_headers.get("warc-target-uri")
    date = warc_headers.get("warc-date")
    source_id = warc_headers.get("warc-record-id")
    source_key = f"{source_id} {uri} {date} {payload_digest}"
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_key} {warc_type}').urn}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, block) in blocks.items():
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Source-Block-Digest", warc_headers.get("warc-block-digest")),
            ("WARC-Source-Payload-Digest", payload_digest),
            ("Content-Type", content_type),
        ]
        yield warc_type, ids[
            warc_type
        ], source_id, uri, payload_digest, is_intact, problem, build_record(
            fields, block.encode()
        )


def _read_payload(response: Message, max_bytes: int) -> tuple[str | None, dict]:
    """Extract a response's plain text (None for non-text content) and, for HTML, its title and links."""
    headers = response.by_name()
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/plain", *_HTML_TYPES)):
        return None, {}
    payload = (
        _decode_chunked_body(response.body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else response.body
    )
    payload = _decompress_payload(
        payload, headers.get("content-encoding", "").lower(), max_bytes
    )
    text = _decode_text(payload, content_type)
    return _parse_html(text) if content_type.startswith(_HTML_TYPES) else (text, {})


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers may dechunk the body but keep the Transfer-Encoding header, so a body that does not start with a chunk
    is returned unchanged.
    """
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER.match(body, offset)) and (
        size := min(int(header[1], 16), len(body))
    ):
        chunks.append(body[header.end() : (offset := header.end() + size)])
    return b"".join(chunks) if chunks or header else body


def _decompress_payload(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # Some servers send raw deflate data without the two-byte zlib header.
    has_header = payload.startswith(_GZIP_MAGIC) or (
        payload[0] % 16 == 8 and int.from_bytes(payload[:2]) % 31 == 0
    )
    window_bits = (
        -zlib.MAX_WBITS
        if encoding == "deflate" and not has_header
        else zlib.MAX_WBITS | 32
    )
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(window_bits)
        decompressed += decompressor.decompress(
            payload, max_bytes + 1 - len(decompressed)
        )
        if len(decompressed) > max_bytes:
            raise ValueError(f"payload unpacks to more than {max_bytes} bytes")
        if not decompressor.eof:
            raise ValueError("truncated payload")
        if not (payload := decompressor.unused_data).startswith(_GZIP_MAGIC):
            return bytes(decompressed)


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode text with browser charset precedence: BOM, header, declaration in the first kilobyte, then UTF-8."""
    bom_charset = next(
        (charset for bom, charset in _BOM_ENCODINGS.items() if payload.startswith(bom)),
        None,
    )
    charset_match = _CHARSET.search(content_type.encode() + b" " + payload[:1024])
    try:
        charset = (
            bom_charset
            or codecs.lookup(
                charset_match[1].decode() if charset_match else "utf-8"
            ).name
        )
        text = payload.decode(
            "cp1252" if charset in _WESTERN_CHARSETS else charset, "replace"
        )
        # Some codecs can produce lone surrogates, which cannot be encoded in a UTF-8 record.
        text.encode()
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")


def _parse_html(html: str) -> tuple[str, dict]:
    blocks: list[list[str]] = [[]]
    title, links, position = None, [], 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            blocks[-1].append(unescape_html(html[position : match.start()]))
        position = match.end()
        raw_text_tag, _, tag, attributes = match.groups("")
        if (tag := tag.lower()) in BLOCK_TAGS:
            if blocks[-1]:
                blocks.append([])
        elif attributes and tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append({"element": tag, "url": unescape_html(url)})
        elif title is None and raw_text_tag.lower() == "title":
            title = extract_raw_text(match[0])
            blocks += [[title], []]
    blocks[-1].append(unescape_html(html[position:]))
    return join_text_blocks(["".join(block) for block in blocks]), {
        "title": title,
        "links": links,
    }
