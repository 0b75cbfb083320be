"""Tests for the CLI commands, run in the shared test SparkSession."""

import json
import logging
import os
import signal
import time
from threading import Thread

import pytest

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_same_rows,
    make_message,
    ticket,
)
from ticketloom.cli import build_parser
from ticketloom.jobs.cleaning import ValidatedTicketStore
from ticketloom.jobs.daily_store import DailyStore
from ticketloom.jobs.replay import ReplayStore
from ticketloom.operators.validation import decode_and_validate
from ticketloom.sources.tables import table_path
from ticketloom.streaming.progress import ProgressLogger
from ticketloom.streaming.sessions import CustomerSessions


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("enrich", True),
        ("enrich --data d", False),
        ("enrich --from-folder d", False),
        ("intake d", False),
        ("produce", True),
        ("produce --to-folder d", False),
        ("replay 2026-04-06 2026-04-13 d", True),
    ],
)
def test_connector_is_required_only_for_broker_commands(arguments, expected):
    args = build_parser().parse_args(arguments.split())
    assert args.needs_broker(args) == expected


def test_producer_emits_valid_tickets_until_interrupted(spark, command, tmp_path):
    def interrupt_after_a_few_batches():
        deadline = time.monotonic() + 60
        while (
            len(list(tmp_path.glob("part-00000*"))) < 3 and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        os.kill(os.getpid(), signal.SIGINT)

    Thread(target=interrupt_after_a_few_batches, daemon=True).start()
    command("produce", "--rate", 50, "--to-folder", tmp_path)

    assert not spark.streams.active
    records = decode_and_validate(spark.read.parquet(str(tmp_path)), "value").collect()
    assert records
    assert all(
        row.reject_reason is None and row.key.decode() == row.ticket_id
        for row in records
    )


def test_consumer_incrementally_reads_producer_output_directory(
    spark, command, environment, tmp_path
):
    topic_dir = tmp_path / "topic"
    export_dir = tmp_path / "exported"
    for seed in (1, 2):
        command("produce", "--rows", 30, "--seed", seed, "--to-folder", topic_dir)
        command("quarantine", "--from-folder", topic_dir, "--catch-up")
    command("results", "quarantine", "--output", export_dir)

    rows = spark.read.parquet(str(export_dir)).collect()
    assert len(rows) == len({(row.msg_partition, row.msg_offset) for row in rows}) == 60
    assert all(row.reject_reason is None and row.support_team for row in rows)


def test_results_command_detects_enrichment_sink_format(
    command, environment, tmp_path, capsys
):
    with pytest.raises(FileNotFoundError):
        command("results", "enrich")
    append_parquet_file(tmp_path, "ticket_messages", [make_message(0, ticket())])
    command("enrich", "--data", tmp_path, "--sinks", "parquet", "--catch-up")
    command("results", "enrich")
    assert "TechSupport_Tier2" in capsys.readouterr().out


def test_every_batch_is_logged(spark, command, environment, tmp_path, caplog):
    append_parquet_file(
        tmp_path,
        "ticket_messages",
        [make_message(offset, ticket()) for offset in range(3)],
    )
    caplog.set_level(logging.INFO, "ticketloom")
    spark.streams.addListener(listener := ProgressLogger())
    try:
        command("enrich", "--data", tmp_path, "--sinks", "json", "--catch-up")
        deadline = time.monotonic() + 30
        while "stopped" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert "batch 0: read 3 rows" in caplog.text


def test_other_streaming_jobs_use_separate_output_directories(
    spark, command, environment, tmp_path
):
    append_parquet_file(tmp_path, "ticket_messages", [make_message(0, ticket())])
    command("sessions", "--data", tmp_path, "--catch-up")
    assert CustomerSessions(spark, tmp_path / "out" / "sessions").read().count() == 1


def test_batch_commands_run_end_to_end(spark, command, awkward_data, tmp_path, capsys):
    tickets_dir = tmp_path / "generated"
    export_file = tmp_path / "export.jsonl"
    export_file.write_text(
        "\n".join(json.dumps(ticket(priority=priority)) for priority in ("LOW", "HIGH"))
    )

    command("generate", tickets_dir, "--rows", 40, "--start", "2026-04-06")
    command("validate", tickets_dir, tmp_path / "checked")
    command("recover", tmp_path / "checked")
    command("store", tickets_dir, tmp_path / "daily")
    command("backfill", tmp_path / "daily", "2026-04-01", "2026-04-30", awkward_data)
    command("load", export_file, tmp_path / "loaded")
    command("merge", tickets_dir, export_file, tmp_path / "merged")
    command(
        "replay",
        "2026-04-06",
        "2026-04-13",
        tmp_path / "replay",
        "--data",
        awkward_data,
    )
    command("reconcile", tickets_dir, tmp_path / "missing", "--data", awkward_data)

    assert ValidatedTicketStore(spark, tmp_path / "checked").clean().count() == 40
    assert DailyStore(spark, tmp_path / "daily").table.partitions() == {"2026-04-06": 1}
    assert spark.read.parquet(str(tmp_path / "loaded")).count() == 2
    inserted_df = spark.read.parquet(str(tmp_path / "merged")).filter(
        "merge_action = 'inserted'"
    )
    assert_same_rows(inserted_df.select("priority"), [("HIGH",)])
    assert not ReplayStore(spark, tmp_path / "replay").tickets.read().isEmpty()
    assert "n_topic_only" in capsys.readouterr().out


def test_commands_read_only_current_table_version(spark, command, tmp_path, capsys):
    export_file = tmp_path / "export.jsonl"
    table_dir = tmp_path / "table"
    for priority in ("LOW", "HIGH"):
        export_file.write_text(json.dumps(ticket(priority=priority)))
        command("load", export_file, table_dir)

    command("store", table_dir, tmp_path / "daily")
    command("table", tmp_path / "daily", "--output", tmp_path / "plain")
    exported_df = spark.read.parquet(str(tmp_path / "plain"))
    assert_same_rows(
        exported_df.select("priority", "created_date"), [("HIGH", MONDAY.date())]
    )

    command("superseded", table_dir)
    assert capsys.readouterr().out.split() == [str(table_dir / "version=0")]


def test_query_command_accepts_query_specific_parameters(spark, command, tmp_path):
    append_parquet_file(tmp_path, "tickets", [ticket()])
    command(
        "query",
        "team_due_queue",
        tmp_path,
        "--moment",
        "2026-03-04T08:00",
        "--output",
        tmp_path / "queue",
    )
    assert spark.read.parquet(str(tmp_path / "queue")).first().minutes_left == 60


def test_job_commands_accept_job_specific_parameters(
    command, environment, tmp_path, capsys
):
    append_parquet_file(tmp_path, "tickets", [ticket()])
    append_parquet_file(
        tmp_path,
        "sla_rules",
        [dict(rule_id=9, priority="LOW", target_hours=777, valid_from=MONDAY)],
    )
    append_parquet_file(
        tmp_path, "ticket_messages", [make_message(0, ticket(request_type="OTHER"))]
    )
    command("train", table_path(tmp_path, "tickets"), tmp_path / "models")
    for job, parameter, expected in [
        ("triage", tmp_path / "models", "TechSupport_Tier2"),
        ("dated-slas", table_path(tmp_path, "sla_rules"), " 777|"),
    ]:
        command(job, parameter, "--data", tmp_path, "--catch-up")
        command("results", job)
        assert expected in capsys.readouterr().out


def test_stored_sketches_count_distinct_customers_in_date_range(
    spark, command, tmp_path
):
    append_parquet_file(
        tmp_path, "tickets", [ticket(customer_id=customer_id) for customer_id in "ABA"]
    )
    command("sketch", table_path(tmp_path, "tickets"), tmp_path / "sketches", 1)
    command(
        "customers-between",
        tmp_path / "sketches",
        "2026-03-01",
        "2026-03-31",
        "--output",
        tmp_path / "march",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "march")), [("TechSupport_Tier2", 2)]
    )
