"""Commands that run predefined queries and read the current output of jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketloom.cli.arguments import Commands, add_command, instant
from ticketloom.cli.consumers import JOBS, get_default_output_path
from ticketloom.jobs.customer_sketches import CustomerSketches
from ticketloom.plans.catalog import Query, discover_queries
from ticketloom.sinks.versioned import VersionedTable

# Parsers for query-specific parameters, keyed by type annotation.
_PARSERS_BY_TYPE = {
    int: int,
    date: date.fromisoformat,
    datetime: instant,
    datetime | None: instant,
}


def register(subparsers: Commands) -> None:
    """Register the query and inspection subcommands."""
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries().items():
        parser = _add_output_arguments(
            add_command(query_subparsers, name, partial(_run_query, query), query)
        )
        parser.add_argument("data", help="the data folder")
        for parameter in _get_query_parameters(query):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS_BY_TYPE[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )

    parser = _add_output_arguments(
        add_command(subparsers, "results", _output_job_results)
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="the command that runs the job"
    )
    parser.add_argument("--root", help="the job's own folder, if it was given one")

    parser = _add_output_arguments(add_command(subparsers, "table", _table))
    parser.add_argument("table", help="a folder of version=<n> folders")

    parser = _add_output_arguments(
        add_command(subparsers, "customers-between", _estimate_distinct_customers)
    )
    parser.add_argument("store", help="the folder that `sketch` writes")
    parser.add_argument("first_day", type=date.fromisoformat)
    parser.add_argument("last_day", type=date.fromisoformat)

    parser = add_command(subparsers, "superseded", _superseded)
    parser.add_argument("table", help="a folder of version=<n> folders")


def _add_output_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )
    return parser


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=80)


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _run_query(query: Query, spark: SparkSession, args: Namespace) -> None:
    _write_or_show(
        query(
            spark,
            args.data,
            *(
                getattr(args, parameter.name)
                for parameter in _get_query_parameters(query)
            ),
        ),
        args,
    )


def _output_job_results(spark: SparkSession, args: Namespace) -> None:
    """Print or export what a streaming job has stored so far. The job may be running."""
    _write_or_show(
        JOBS[args.job]
        .open(spark, args.root or get_default_output_path(args.job))
        .read(),
        args,
    )


def _table(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current rows of a versioned table, such as one written by a batch command."""
    _write_or_show(VersionedTable.open(spark, args.table).read(), args)


def _estimate_distinct_customers(spark: SparkSession, args: Namespace) -> None:
    """Estimate each team's distinct customer count over a date range from stored sketches."""
    _write_or_show(
        CustomerSketches(spark, args.store).between(args.first_day, args.last_day), args
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a versioned table that contain only superseded rows. Nothing is deleted."""
    for folder in VersionedTable.open(spark, args.table).superseded():
        print(folder.path)
