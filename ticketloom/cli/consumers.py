"""One command for each streaming job."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketloom.cli.arguments import (
    Commands,
    add_command,
    add_connector_options,
    hours,
    stop_on_signal,
)
from ticketloom.cli.topic import add_topic_arguments, message_stream
from ticketloom.functions.times import HOUR
from ticketloom.settings import Settings
from ticketloom.sources.exports import stream_exports
from ticketloom.sources.tables import stream_table
from ticketloom.streaming.base import StreamJob
from ticketloom.streaming.counts import (
    DailyCounts,
    HeavyCustomers,
    HourlyCounts,
    RunningCounts,
)
from ticketloom.streaming.devices import (
    DeviceAnomalies,
    DeviceFaults,
    DeviceFigures,
    DeviceJob,
)
from ticketloom.streaming.enrichment import (
    DEFAULT_SINKS,
    SINKS,
    PointInTimeSlaEnrichment,
    Enrichment,
    Quarantine,
    TeamDispatcher,
)
from ticketloom.streaming.escalations import Escalations
from ticketloom.streaming.expiry import ExpiryNotices
from ticketloom.streaming.intake import FileIngestion
from ticketloom.streaming.latest import DEFAULT_BUCKETS, LatestTickets
from ticketloom.streaming.periods import TimePartitionedJob
from ticketloom.streaming.redeliveries import DistinctTickets
from ticketloom.streaming.sensors import SensorExport
from ticketloom.streaming.sessions import CustomerSessions
from ticketloom.streaming.surges import UrgentSurges
from ticketloom.streaming.triage import Triage

JOBS: dict[str, type[StreamJob]] = {
    "enrich": Enrichment,
    "quarantine": Quarantine,
    "dispatch": TeamDispatcher,
    "dated-slas": PointInTimeSlaEnrichment,
    "triage": Triage,
    "distinct": DistinctTickets,
    "latest": LatestTickets,
    "running-counts": RunningCounts,
    "daily-counts": DailyCounts,
    "hourly-counts": HourlyCounts,
    "heavy-customers": HeavyCustomers,
    "sessions": CustomerSessions,
    "surges": UrgentSurges,
    "escalations": Escalations,
    "expiry": ExpiryNotices,
    "intake": FileIngestion,
    "sensors": SensorExport,
    "device-figures": DeviceFigures,
    "device-anomalies": DeviceAnomalies,
    "device-faults": DeviceFaults,
}


def register(subparsers: Commands) -> None:
    """Register the streaming job subcommands."""
    parsers = {name: _add_job_command(subparsers, name) for name in JOBS}

    parsers["intake"].add_argument("folder", help="where the export files land")
    parsers["intake"].set_defaults(source=_read_export_stream)
    parsers["sensors"].add_argument(
        "data", help="the data folder that holds the events table"
    )
    parsers["sensors"].set_defaults(source=partial(_read_table_stream, "events"))
    for name, parser in parsers.items():
        if issubclass(JOBS[name], DeviceJob):
            parser.add_argument(
                "data", help="the data folder that holds the sensor_events table"
            )
            parser.set_defaults(source=partial(_read_table_stream, "sensor_events"))
            _add_job_parameter(
                parser, "units_path", help="the Parquet table of accepted units"
            )
        if issubclass(JOBS[name], TimePartitionedJob):
            period_kwargs = {"type": hours, "default": HOUR, "metavar": "HOURS"}
            _add_job_parameter(
                parser,
                "--period",
                **period_kwargs,
                help="the time that one partition covers; default: 1",
            )
        if parser.get_default("source") is message_stream:
            add_topic_arguments(parser)
        else:
            add_connector_options(parser)

    sinks_kwargs = {"nargs": "+", "choices": SINKS, "default": DEFAULT_SINKS}
    _add_job_parameter(
        parsers["enrich"],
        "--sinks",
        **sinks_kwargs,
        help=f"default: {' '.join(DEFAULT_SINKS)}",
    )
    _add_job_parameter(
        parsers["dated-slas"], "rules_path", help="the Parquet table of SLA rules"
    )
    _add_job_parameter(
        parsers["triage"], "models_path", help="the folder that `train` wrote"
    )
    _add_job_parameter(
        parsers["enrich"],
        "--preview",
        type=int,
        metavar="ROWS",
        help="print only so many of a batch",
    )
    _add_job_parameter(
        parsers["latest"],
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="default: %(default)s",
    )
    for name in ("distinct", "sensors"):
        _add_job_parameter(
            parsers[name],
            "--remember",
            type=hours,
            metavar="HOURS",
            help="how long copies are recognised",
        )


def get_default_output_path(job: str) -> str:
    """Return OUTPUT_PATH for the enrichment job, or OUTPUT_PATH/<job> for any other job."""
    root = Settings.from_environment().output_root
    return root if JOBS[job] is Enrichment else f"{root}/{job}"


def _add_job_command(subparsers: Commands, name: str) -> ArgumentParser:
    parser = add_command(subparsers, name, _run_job, JOBS[name])
    parser.add_argument(
        "--root",
        help="the job's own folder; default: OUTPUT_PATH, or the job's name within it",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default="0 seconds",
        metavar="INTERVAL",
        help='time between batches: "5 minutes"',
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="stop after what is there now"
    )
    parser.set_defaults(source=message_stream, job_parameters=())
    return parser


def _add_job_parameter(parser: ArgumentParser, name: str, **options: object) -> None:
    """Add an argument that is passed to the job's constructor under the same name."""
    argument = parser.add_argument(name, **options)
    parser.set_defaults(
        job_parameters=(*parser.get_default("job_parameters"), argument.dest)
    )


def _read_export_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_exports(spark, args.folder, **dict(args.option))


def _read_table_stream(name: str, spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(spark, args.data, name, **dict(args.option))


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job_kwargs = {name: getattr(args, name) for name in args.job_parameters}
    job = JOBS[args.command](
        spark, args.root or get_default_output_path(args.command), **job_kwargs
    )
    trigger = (
        {"availableNow": True} if args.catch_up else {"processingTime": args.every}
    )
    with stop_on_signal() as stop_event:
        job.run(args.source(spark, args), stop_event, **trigger)
