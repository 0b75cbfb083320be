"""Tests for the streaming enrichment job: file sinks, console output, restarts and failure handling."""

import json
import time
from datetime import timedelta
from threading import Event, Timer

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    get_data_file_mtimes,
    make_message,
    ticket,
)
from ticketloom.model import ENRICHED_FIELDS, ROUTED_FIELDS
from ticketloom.plans.ingest import stream_enrich_to_json, stream_enrich_to_parquet
from ticketloom.plans.statements import with_shared_relations
from ticketloom.sources.tables import stream_table
from ticketloom.streaming.enrichment import SINKS, Enrichment


@pytest.fixture
def topic(spark, tmp_path):
    """Return a function that appends tickets to a file-backed topic and returns the whole topic as a stream."""

    def publish(*tickets):
        append_parquet_file(
            tmp_path,
            "ticket_messages",
            [make_message(offset, row) for offset, row in enumerate(tickets)],
        )
        return stream_table(spark, tmp_path, "ticket_messages")

    return publish


@pytest.fixture
def task_log(spark, tmp_path, monkeypatch):
    """Yield a function that polls for the rows printed by Spark tasks."""
    sc = spark.sparkContext
    log_path = tmp_path / "executor.log"
    # Changing the environment forces new Python workers, whose output Spark redirects to the JVM's current stderr.
    monkeypatch.setitem(sc.environment, "EXECUTOR_LOG", str(log_path))
    original_stderr = sc._jvm.System.err
    log_stream = sc._jvm.java.io.PrintStream(str(log_path))

    def wait_for_rows(min_rows):
        deadline = time.monotonic() + 10
        while True:
            lines = log_path.read_text("utf-8", "replace").split("\n")[:-1]
            parsed_rows = (
                tuple(line.split(" | "))
                for line in lines
                if not line.startswith("Batch ")
            )
            data_rows = [row for row in parsed_rows if row != ENRICHED_FIELDS]
            if len(data_rows) >= min_rows or time.monotonic() > deadline:
                return data_rows
            time.sleep(0.1)

    sc._jvm.System.setErr(log_stream)
    yield wait_for_rows
    sc._jvm.System.setErr(original_stderr)
    log_stream.close()


@pytest.fixture
def executor_log(spark, monkeypatch, task_log):
    """Return `task_log` with the master URL patched to simulate a cluster session."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    return task_log


def make_large_tickets(ticket_numbers):
    """Build synthetic tickets, each with a 1 MB request."""
    return [ticket(number, request="é" * 500_000) for number in ticket_numbers]


@pytest.mark.parametrize("query", [stream_enrich_to_json, stream_enrich_to_parquet])
@pytest.mark.side_by_side
def test_every_message_is_enriched_and_stored(spark, any_data, query):
    stored = query(spark, any_data)
    assert tuple(stored.columns) == ENRICHED_FIELDS
    assert stored.filter("processed_at IS NULL").isEmpty()
    expected_sql = with_shared_relations(
        f"SELECT {', '.join(ROUTED_FIELDS)} FROM message_facts"
    )
    assert_matches_sql(stored.drop("processed_at"), any_data, expected_sql)


def test_json_sink_writes_all_fields_and_checkpoints_under_output_root(
    spark, topic, tmp_path
):
    root = tmp_path / "out"
    Enrichment(spark, root).catch_up(topic(ticket(), None))
    lines = [
        line
        for path in (root / "json").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert [tuple(json.loads(line)) for line in lines] == [ENRICHED_FIELDS] * 2
    assert (root / "_checkpoint" / "offsets" / "0").exists()


def test_every_sink_resumes_with_only_new_messages(spark, topic, tmp_path, capsys):
    def run_job(run_number, stream):
        job = Enrichment(
            spark, tmp_path / "out", SINKS, now=MONDAY + timedelta(seconds=run_number)
        )
        return job.catch_up(stream), capsys.readouterr().out

    long_text = "une demande bien plus longue que vingt caractères " * 5
    _, stdout = run_job(1, topic(ticket(1, request=long_text)))
    assert long_text in stdout
    initial_mtimes = get_data_file_mtimes(tmp_path / "out")

    stream = topic(ticket(2), ticket(2))
    _, stdout = run_job(2, stream)
    assert (stdout.count("TCK-00000001"), stdout.count("TCK-00000002")) == (0, 2)

    job, stdout = run_job(3, stream)
    assert stdout == ""
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path / "out").items()
    for sink in job.files.values():
        ticket_runs = [
            (row.ticket_id, row.processed_at.second) for row in sink.read().collect()
        ]
        assert_same_rows(
            ticket_runs, [("TCK-00000001", 1), ("TCK-00000002", 2), ("TCK-00000002", 2)]
        )


@pytest.mark.parametrize(
    ("preview", "shown", "heading"),
    [(None, 1200, "1200 rows"), (20, 20, "20 of 1200 rows")],
)
def test_console_sink_prints_full_batch_unless_preview_is_set(
    spark, topic, tmp_path, capsys, preview, shown, heading
):
    stream = topic(*(ticket(i, request="deux\nlignes") for i in range(1200)))
    Enrichment(spark, tmp_path / "out", ["console"], preview=preview).catch_up(stream)
    title, columns, *lines = capsys.readouterr().out.strip().split("\n")
    assert (title, columns) == (f"Batch 0: {heading}", " | ".join(ENRICHED_FIELDS))
    assert len(lines) == len({line.partition(" | ")[0] for line in lines}) == shown


def test_cluster_executor_logs_match_file_sink_output(
    spark, topic, tmp_path, capsys, executor_log
):
    # Several tasks print concurrently, and each line exceeds the atomic write limit of a pipe.
    for start in range(0, 400, 100):
        stream = topic(
            *(ticket(i, request=f"été {i} " * 1000) for i in range(start, start + 100))
        )
    job = Enrichment(spark, tmp_path / "out", SINKS).catch_up(stream)
    heading, *other_lines = capsys.readouterr().out.splitlines()
    assert (heading, len(other_lines)) == (
        "Batch 0: 400 rows, printed in the executors' logs",
        0,
    )
    for sink in job.files.values():
        stored = [map(str, row) for row in sink.read().select(*ROUTED_FIELDS).collect()]
        assert_same_rows([row[:-1] for row in executor_log(400)], stored)


def test_cluster_job_collects_only_preview_rows_to_driver(
    spark, topic, tmp_path, capsys, executor_log
):
    stream = topic(ticket(1, request="deux\r\nlignes"), ticket(2, request=""), None)
    assert Enrichment(spark, tmp_path / "out").catch_up(stream).read().count() == 3
    assert (
        capsys.readouterr().out == "Batch 0: 3 rows, printed in the executors' logs\n"
    )
    expected = [
        ("TCK-00000001", r"deux\r\nlignes"),
        ("TCK-00000002", ""),
        ("NULL", "NULL"),
    ]
    assert_same_rows([(row[0], row[3]) for row in executor_log(3)], expected)

    Enrichment(spark, tmp_path / "previewed", preview=2).catch_up(stream)
    title, columns, *lines = capsys.readouterr().out.strip().split("\n")
    assert (title, columns, len(lines)) == (
        "Batch 0: 2 of 3 rows",
        " | ".join(ENRICHED_FIELDS),
        2,
    )


def test_cluster_restart_prints_only_new_messages(
    spark, topic, tmp_path, capsys, executor_log
):
    def run_job(stream):
        Enrichment(spark, tmp_path / "out").catch_up(stream)
        return capsys.readouterr().out

    assert (
        run_job(topic(ticket(1), ticket(2)))
        == "Batch 0: 2 rows, printed in the executors' logs\n"
    )
    assert run_job(topic()) == "Batch 1: 0 rows, printed in the executors' logs\n"
    stream = topic(ticket(3), ticket(3))
    assert run_job(stream) == "Batch 2: 2 rows, printed in the executors' logs\n"
    assert run_job(stream) == ""
    assert sorted(row[0] for row in executor_log(4)) == [
        f"TCK-0000000{number}" for number in (1, 2, 3, 3)
    ]


def test_local_session_prints_large_batch_from_tasks(
    spark, topic, tmp_path, capsys, task_log
):
    for start in range(0, 40, 10):
        stream = topic(*make_large_tickets(range(start, start + 10)), None)
    job = Enrichment(spark, tmp_path / "out").catch_up(stream)
    heading, *other_lines = capsys.readouterr().out.splitlines()
    assert (heading, len(other_lines)) == (
        "Batch 0: 44 rows, printed to standard error",
        0,
    )
    stored = job.read().select(*ROUTED_FIELDS).fillna("NULL").collect()
    assert_same_rows(
        [row[:-1] for row in task_log(44)], [map(str, row) for row in stored]
    )

    Enrichment(spark, tmp_path / "previewed", ["console"], preview=2).catch_up(stream)
    title, columns, *lines = capsys.readouterr().out.strip().split("\n")
    assert (title, columns, len(lines)) == (
        "Batch 0: 2 of 44 rows",
        " | ".join(ENRICHED_FIELDS),
        2,
    )


def test_local_restart_prints_large_backlog_once_without_collecting_it(
    spark, topic, tmp_path, capsys, task_log
):
    def run_job(stream):
        Enrichment(spark, tmp_path / "out").catch_up(stream)
        return [
            line.partition(" | ")[0] for line in capsys.readouterr().out.splitlines()
        ]

    assert run_job(topic(ticket(1))) == [
        "Batch 0: 1 rows",
        "ticket_id",
        "TCK-00000001",
        "",
    ]
    assert run_job(topic(*make_large_tickets([2, 3] * 20))) == [
        "Batch 1: 40 rows, printed to standard error"
    ]
    stream = topic()
    assert run_job(stream) == ["Batch 2: 0 rows", "ticket_id", ""]
    assert run_job(stream) == []
    assert (
        sorted(row[0] for row in task_log(40))
        == ["TCK-00000002"] * 20 + ["TCK-00000003"] * 20
    )
    assert Enrichment.open(spark, tmp_path / "out").read().count() == 41


def test_read_ignores_uncommitted_files(spark, topic, tmp_path):
    job = Enrichment(spark, tmp_path / "out", ["json"]).catch_up(topic(ticket(1)))
    (tmp_path / "out" / "json" / "part-99999-cut-short.json").write_text(
        json.dumps(ticket(2))
    )
    assert job.read().count() == 1


def test_sink_failure_stops_all_queries_and_propagates_error(spark, topic, tmp_path):
    def fail(batch, batch_id):
        raise OSError("disk full")

    class WithFailingSink(Enrichment):
        def writers(self, stream):
            failing_writer = stream.writeStream.foreachBatch(fail).option(
                "checkpointLocation", str(tmp_path / "failing")
            )
            return [*super().writers(stream), failing_writer]

    with pytest.raises(StreamingQueryException, match="disk full"):
        WithFailingSink(spark, tmp_path / "out").run(topic(ticket()))
    assert not spark.streams.active


def test_sink_startup_failure_stops_running_queries(spark, topic, tmp_path):
    class WithInvalidSink(Enrichment):
        def writers(self, stream):
            return [
                *super().writers(stream),
                stream.writeStream.format("noop").outputMode("complete"),
            ]

    with pytest.raises(AnalysisException):
        WithInvalidSink(spark, tmp_path / "out").run(topic(ticket()))
    assert not spark.streams.active


def test_job_runs_until_stop_event_is_set(spark, topic, tmp_path):
    stop_event = Event()
    Timer(3, stop_event.set).start()
    Enrichment(spark, tmp_path / "out").run(topic(ticket()), stop_event)
    assert stop_event.is_set()
    assert not spark.streams.active


def test_unknown_sinks_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="sinks"):
        Enrichment(spark, tmp_path, ["csv"])
