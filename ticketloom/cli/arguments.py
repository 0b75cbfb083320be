"""Shared CLI helpers for argument parsing and signal handling."""

import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from threading import Event
from typing import Protocol

from pyspark.sql import SparkSession


class Commands(Protocol):
    """Protocol for the object returned by `ArgumentParser.add_subparsers`."""

    def add_parser(self, name: str, **options: str) -> ArgumentParser:
        """Add a subcommand."""


def add_command(
    subparsers: Commands,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    doc_source: object = None,
) -> ArgumentParser:
    """Add a subcommand with help text from the docstring of `doc_source`, falling back to `handler`."""
    description = (doc_source or handler).__doc__
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(run=handler, needs_broker=lambda args: False)
    return parser


def add_connector_options(parser: ArgumentParser) -> None:
    """Add `--option`, whose key-value pairs are passed through to the Spark source or sink."""
    parser.add_argument(
        "--option",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of the Spark connector, such as maxOffsetsPerTrigger or kafka.security.protocol",
    )


def key_value(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE."""
    key, value = text.split("=", 1)
    return key, value


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def hours(text: str) -> timedelta:
    """Parse a number of hours."""
    return timedelta(hours=float(text))


@contextmanager
def stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so queries shut down gracefully instead of mid-call."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
