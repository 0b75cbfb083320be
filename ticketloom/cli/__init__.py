"""Stream processing and analytics for customer-support tickets.

KAFKA_BOOTSTRAP_SERVERS and KAFKA_TOPIC identify the ticket topic. OUTPUT_PATH sets the streaming jobs' output root.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from ticketloom.cli import batch, consumers, producers, reading
from ticketloom.cli.arguments import key_value
from ticketloom.session import build_session
from ticketloom.streaming.progress import ProgressLogger
from ticketloom.workspace import scratch_space


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose `run(spark, args)` and `needs_broker(args)`."""
    parser = ArgumentParser(prog="ticketloom", description=__doc__)
    parser.add_argument(
        "--conf",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (producers, consumers, batch, reading):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. Exceptions propagate so the process exits with a nonzero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    session = build_session(
        f"ticketloom {args.command}",
        kafka=args.needs_broker(args),
        conf=dict(args.conf),
    )
    with session as spark, scratch_space(spark):
        spark.streams.addListener(ProgressLogger())
        args.run(spark, args)
