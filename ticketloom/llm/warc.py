"""Read and write WARC web archives (ISO 28500) as DataFrames with one binary `record` per row."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.tasks import map_partitions

_RECORD_END = "\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        pairs = (line.split(":", 1) for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, value in pairs],
            b"".join(body),
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(record: bytes) -> Message:
    """Parse a WARC record, raising a descriptive `ValueError` if it is malformed or truncated."""
    message = Message.parse(record)
    if len(message.body) < (length := _parse_content_length(message)):
        raise ValueError("truncated record")
    return message._replace(body=message.body[:length])


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting `fields` set to None and adding the digest and length of `block`."""
    headers = [
        *fields,
        ("WARC-Block-Digest", compute_digest(block)),
        ("Content-Length", len(block)),
    ]
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1, prefixed with the algorithm name."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check `data` against a hex or Base32 `algorithm:value` digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path` into the columns `file`, `record_no` and `record`.

    Each task loads one whole archive at a time, so archives must be under 2 GB, as is typical for crawls. A corrupt
    archive yields the records before the corruption, followed by one row with a null record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(
        files, _iter_archive_rows, "file string, record_no long, record binary"
    )


def write_warc(records: DataFrame, path: str, *, compressed: bool = True) -> None:
    """Write the non-null `record` values to a new directory, with one archive per partition.

    Spark's text writer passes the bytes through unchanged and names the files. Gzip applies per file, not per record.
    """
    text_records = records.filter(F.col("record").isNotNull()).select(
        F.col("record").cast("string")
    )
    text_records.write.text(
        path, compression="gzip" if compressed else "none", lineSep=_RECORD_END
    )


def _parse_content_length(header: Message) -> int:
    length = header.by_name().get("content-length", "")
    if not (
        header.first_line.startswith("WARC/") and re.fullmatch("[0-9]{1,10}", length)
    ):
        raise ValueError("not a WARC record")
    return int(length)


def _iter_archive_rows(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        stream, record_no = io.BytesIO(content), 0
        try:
            for record in _iter_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            ):
                yield path, record_no, record
                record_no += 1
        except (EOFError, OSError, ValueError, zlib.error):
            yield path, record_no, None


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    lines: list[bytes] = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            header, lines = b"".join([*lines, line]), []
            length = _parse_content_length(Message.parse(header))
            if len(block := stream.read(length)) < length:
                raise EOFError
            yield header + block
    if lines:
        raise EOFError
