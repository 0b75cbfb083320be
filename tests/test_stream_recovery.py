"""Streaming results do not depend on batch boundaries, message order, restarts or replayed batches."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from shutil import copy, copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    delete_last_commit,
    make_message,
    run_sql,
    ticket,
)
from ticketloom.functions.times import HOUR
from ticketloom.plans.statements import load_statements, with_shared_relations
from ticketloom.sinks.folders import Folder
from ticketloom.sources.tables import read_table, stream_table, table_path
from ticketloom.streaming.counts import (
    DailyCounts,
    HeavyCustomers,
    HourlyCounts,
    RunningCounts,
)
from ticketloom.streaming.devices import DeviceAnomalies, DeviceFaults, DeviceFigures
from ticketloom.streaming.enrichment import (
    PointInTimeSlaEnrichment,
    Enrichment,
    Quarantine,
    TeamDispatcher,
)
from ticketloom.streaming.escalations import Escalations
from ticketloom.streaming.expiry import ExpiryNotices
from ticketloom.streaming.intake import FileIngestion
from ticketloom.streaming.latest import LatestTickets
from ticketloom.streaming.periods import TimePartitionedJob
from ticketloom.streaming.redeliveries import DistinctTickets
from ticketloom.streaming.sensors import SensorExport
from ticketloom.streaming.sessions import CustomerSessions
from ticketloom.streaming.surges import UrgentSurges

SQL = load_statements()
EXPECTED_SQL_BY_JOB = {
    Enrichment: with_shared_relations(
        "SELECT ticket_id, request, support_team, sla_hours FROM message_facts"
    ),
    Quarantine: SQL["stream_validate_quarantine"],
    TeamDispatcher: SQL["stream_dispatch_by_team"],
    PointInTimeSlaEnrichment: SQL["stream_sla_by_rule_table"],
    DistinctTickets: SQL["stream_drop_redeliveries"],
    LatestTickets: SQL["stream_latest_ticket_upsert"],
    RunningCounts: SQL["stream_ticket_counts"],
    DailyCounts: SQL["stream_daily_counts_upsert"],
    HourlyCounts: SQL["stream_hourly_team_counts"],
    CustomerSessions: SQL["stream_customer_sessions"],
    UrgentSurges: SQL["stream_urgent_surges"],
    Escalations: SQL["stream_priority_escalations"],
    ExpiryNotices: SQL["stream_sla_expiry_alerts"],
    FileIngestion: SQL["stream_file_intake"],
    SensorExport: SQL["stream_sensor_export"],
    DeviceFigures: SQL["stream_sensor_hourly_figures"],
    DeviceAnomalies: SQL["stream_sensor_anomalies"],
    DeviceFaults: SQL["stream_sensor_fault_context"],
    # With fewer customers than counters, the summary is exact.
    HeavyCustomers: with_shared_relations(
        """SELECT customer_id, count(*) AS est_messages, sum(count(*)) OVER () AS n_total
        FROM message_facts WHERE customer_id IS NOT NULL GROUP BY 1 QUALIFY est_messages > 0.005 * n_total"""
    ),
}
DEVICE_JOBS = (DeviceFigures, DeviceAnomalies, DeviceFaults)
SOURCE_TABLE_BY_JOB = {
    FileIngestion: "ticket_files",
    SensorExport: "events",
} | dict.fromkeys(DEVICE_JOBS, "sensor_events")
LAYOUT_OPTIONS_BY_JOB = {LatestTickets: {"buckets": 4}}
LOOKUP_TABLE_BY_JOB = {PointInTimeSlaEnrichment: "sla_rules"} | dict.fromkeys(
    DEVICE_JOBS, "sensor_units"
)


@pytest.fixture
def restart(awkward_data):
    """Provide a function that runs a new job instance, with the same root, on the input in the test's data folder."""

    def run_job(spark, job_type, data_dir, period=6 * HOUR):
        layout = (
            {"period": period}
            if issubclass(job_type, TimePartitionedJob)
            else LAYOUT_OPTIONS_BY_JOB.get(job_type, {})
        )
        lookup_args = (
            [table_path(awkward_data, LOOKUP_TABLE_BY_JOB[job_type])]
            if job_type in LOOKUP_TABLE_BY_JOB
            else []
        )
        stream = stream_table(
            spark,
            data_dir,
            SOURCE_TABLE_BY_JOB.get(job_type, "ticket_messages"),
            maxFilesPerTrigger=1,
        )
        return job_type(spark, data_dir / "job", *lookup_args, **layout).catch_up(
            stream
        )

    return run_job


@pytest.fixture
def crashing_at_second_output(monkeypatch):
    """Provide a context manager that lets a job commit one staged output under a folder and fails the second."""
    move_counters = {}
    original_move_to = Folder.move_to

    def move_or_crash(staging_folder, target):
        if any(
            next(move_counters[folder]) == 1
            for folder in Path(target.path).parents
            if folder in move_counters
        ):
            raise OSError("machine lost")
        original_move_to(staging_folder, target)

    @contextmanager
    def inject_crash(folder):
        move_counters[folder] = count()
        yield
        del move_counters[folder]

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    return inject_crash


def assert_expected_result(job, data_dir):
    columns, rows = run_sql(data_dir, EXPECTED_SQL_BY_JOB[type(job)])
    assert_same_rows(job.read().select(*columns), rows)


def copy_files_incrementally(source_dir, target_dir, table):
    """Return a generator that copies one of the table's files to the target directory per iteration."""
    folder = Path(table_path(target_dir, table))
    folder.mkdir()
    return (
        copy(part_file, folder)
        for part_file in sorted(Path(table_path(source_dir, table)).iterdir())
    )


@pytest.mark.parametrize("job_type", EXPECTED_SQL_BY_JOB)
@pytest.mark.side_by_side
def test_results_match_sql_when_out_of_order_batches_are_replayed(
    spark, job_type, restart, awkward_data, tmp_path
):
    table = SOURCE_TABLE_BY_JOB.get(job_type, "ticket_messages")
    for _ in copy_files_incrementally(awkward_data, tmp_path, table):
        delete_last_commit(restart(spark, job_type, tmp_path).checkpoint)
    append_parquet_file(tmp_path, table, [])
    assert_expected_result(restart(spark, job_type, tmp_path), awkward_data)


@pytest.mark.parametrize(
    "job_type",
    [CustomerSessions, UrgentSurges, Escalations, ExpiryNotices, LatestTickets],
)
@pytest.mark.side_by_side
def test_results_match_sql_for_in_order_batches_split_at_midnight(
    spark, job_type, restart, awkward_data, tmp_path
):
    messages = [
        row.asDict()
        for row in read_table(spark, awkward_data, "ticket_messages").collect()
    ]
    for week in sorted({row["msg_timestamp"].isocalendar().week for row in messages}):
        weekly_batch = [
            row for row in messages if row["msg_timestamp"].isocalendar().week == week
        ]
        append_parquet_file(tmp_path, "ticket_messages", weekly_batch)
        job = restart(spark, job_type, tmp_path, period=HOUR)
    assert_expected_result(job, awkward_data)


@pytest.mark.parametrize(
    "job_type",
    [
        Quarantine,
        TeamDispatcher,
        HourlyCounts,
        LatestTickets,
        UrgentSurges,
        Escalations,
        ExpiryNotices,
        FileIngestion,
        SensorExport,
        DeviceFaults,
    ],
)
@pytest.mark.side_by_side
def test_recovers_from_partially_committed_batch(
    spark, job_type, restart, crashing_at_second_output, awkward_data, tmp_path
):
    for _ in copy_files_incrementally(
        awkward_data, tmp_path, SOURCE_TABLE_BY_JOB.get(job_type, "ticket_messages")
    ):
        with crashing_at_second_output(tmp_path), pytest.raises(
            StreamingQueryException, match="machine lost"
        ):
            restart(spark, job_type, tmp_path)
        job = restart(spark, job_type, tmp_path)
    assert_expected_result(job, awkward_data)


@pytest.mark.parametrize(
    "job_type", [Enrichment, Quarantine, TeamDispatcher, DistinctTickets, DailyCounts]
)
@pytest.mark.side_by_side
def test_existing_output_without_checkpoint_raises_to_prevent_data_loss(
    spark, job_type, restart, tmp_path
):
    for data_dir in (tmp_path / "old", tmp_path / "restored"):
        append_parquet_file(data_dir, "ticket_messages", [make_message(0, ticket())])
    root = restart(spark, job_type, tmp_path / "old").root
    copytree(root, tmp_path / "restored" / "job", ignore=ignore_patterns("_checkpoint"))
    with pytest.raises(FileExistsError, match="checkpoint"):
        restart(spark, job_type, tmp_path / "restored")
