"""Tests that batch jobs are idempotent and do not modify unrelated data."""

import json
from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    make_message,
    collect_sorted_rows,
    count_input_rows,
    ticket,
)
from ticketloom.functions.times import DAY, HOUR
from ticketloom.jobs import daily_store, loading
from ticketloom.jobs.cleaning import ValidatedTicketStore
from ticketloom.jobs.customer_sketches import CustomerSketches
from ticketloom.jobs.daily_store import DailyStore
from ticketloom.jobs.loading import (
    apply_corrections,
    get_latest_lines,
    load_exports,
    merge_exports,
)
from ticketloom.jobs.reconciliation import reconcile
from ticketloom.jobs.replay import ReplayStore
from ticketloom.jobs.warehouse import TicketWarehouse
from ticketloom.model import TICKET_FIELDS, TICKET_SCHEMA
from ticketloom.operators.enrichment import with_created_time
from ticketloom.operators.ordering import with_rank
from ticketloom.plans.statements import load_statements
from ticketloom.session import unless_configured
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.sources.exports import read_export_lines
from ticketloom.sources.tables import read_table, stream_table
from ticketloom.streaming.enrichment import Enrichment


def test_malformed_export_line_does_not_affect_other_lines_or_fail_job(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        json.dumps(ticket(1)),
        "",
        " \t",
        '{"request": "cou',
        json.dumps([ticket(), ticket()]),
        "[]",
    ]
    (tmp_path / "export.jsonl").write_text(
        "\n".join([*lines, json.dumps(ticket(2, priority=4))])
    )
    loaded_df = load_exports(spark, str(tmp_path / "export.jsonl"), tmp_path / "table")
    assert loaded_df.filter("processed_at IS NULL").isEmpty()
    assert_same_rows(
        loaded_df.select("ticket_id", "priority", "sla_hours"),
        [
            ("TCK-00000001", "LOW", 48),
            ("TCK-00000002", "4", 48),
            *[(None, None, 48)] * 3,
        ],
    )


def test_line_numbers_are_stable_when_partition_size_changes(spark, tmp_path):
    (tmp_path / "export.jsonl").write_text(
        "".join(f"{number}\n" for number in range(1, 2001))
    )
    with unless_configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_export_lines(spark, str(tmp_path))
    assert_same_rows(
        lines.drop("file_name"), [(number, str(number)) for number in range(1, 2001)]
    )


def test_merge_exports_is_idempotent(spark, awkward_data, tmp_path):
    inputs = read_table(spark, awkward_data, "tickets"), read_table(
        spark, awkward_data, "ticket_files"
    )
    first = merge_exports(*inputs, tmp_path)
    second = merge_exports(*inputs, tmp_path)
    assert_same_rows(
        first.select("merge_action").distinct(),
        [("inserted",), ("kept",), ("updated",)],
    )
    assert_same_rows(second, first.withColumn("merge_action", F.lit("kept")))


def test_tickets_remain_readable_after_first_merge_fails(
    spark, awkward_data, tmp_path, monkeypatch
):
    tickets = read_table(spark, awkward_data, "tickets")
    monkeypatch.setattr(
        loading, "apply_corrections", Mock(side_effect=OSError("machine lost"))
    )
    with pytest.raises(OSError, match="machine lost"):
        merge_exports(
            tickets, read_table(spark, awkward_data, "ticket_files"), tmp_path
        )
    assert_same_rows(
        VersionedTable.open(spark, tmp_path).read().drop("merge_action"), tickets
    )


@pytest.mark.parametrize("flood_rows", [1, 2])
def test_corrections_match_sql_for_heavily_duplicated_tickets(
    spark, awkward_data, flood_rows
):
    corrections = get_latest_lines(read_table(spark, awkward_data, "ticket_files"))
    merged_df = apply_corrections(
        read_table(spark, awkward_data, "tickets"), corrections, flood_rows
    )
    assert_matches_sql(merged_df, awkward_data, load_statements()["merge_ticket_files"])


def test_quarantine_recovery_is_idempotent(spark, tmp_path):
    store = ValidatedTicketStore(spark, tmp_path)
    recoverable = ticket(2, priority="high")
    unrecoverable = ticket(3, customer_id="1000", priority="P1")
    store.load(create_df(spark, [ticket(1), recoverable, recoverable, unrecoverable]))
    assert (store.clean().count(), store.quarantine().count()) == (1, 3)
    for _ in range(2):
        store.recover()
        assert_same_rows(
            store.clean().select("priority", "sla_hours"),
            [("LOW", 48), ("HIGH", 6), ("HIGH", 6)],
        )
        reasons = store.quarantine().select("first_reason", "final_reason")
        assert_same_rows(reasons, [("bad_customer_id", "unknown_priority")])


def test_backfill_writes_only_requested_partitions_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    rules = read_table(spark, awkward_data, "routing_rules"), read_table(
        spark, awkward_data, "sla_rules"
    )
    store = DailyStore(spark, tmp_path)
    store.load(read_table(spark, awkward_data, "tickets"))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    initial_rows = collect_sorted_rows(store.read().drop("processed_at"))

    store.backfill(date(2026, 4, 5), date(2026, 4, 6), *rules)
    backfilled_rows = collect_sorted_rows(store.read().drop("processed_at"))
    store.backfill(date(2026, 4, 5), date(2026, 4, 6), *rules)

    assert (
        initial_rows
        != backfilled_rows
        == collect_sorted_rows(store.read().drop("processed_at"))
    )
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    written_partitions = {
        path.parent.name
        for path in get_data_file_mtimes(tmp_path).keys() - initial_mtimes.keys()
    }
    assert written_partitions == {"created_date=2026-04-05", "created_date=2026-04-06"}


def test_daily_store_preserves_extreme_dates(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-18:00",
        "hier",
    ]
    tickets = create_df(
        spark, [ticket(created_at=timestamp) for timestamp in timestamps]
    )
    store = DailyStore(spark, tmp_path)
    store.load(tickets)
    date_columns = ["created_at", F.unix_date("created_date")]
    assert_same_rows(
        store.read().select(date_columns),
        with_created_time(tickets).select(date_columns),
    )


def test_compaction_preserves_rows_and_writes_one_file_per_day(
    spark, awkward_data, tmp_path
):
    stream = stream_table(spark, awkward_data, "ticket_messages", maxFilesPerTrigger=1)
    job = Enrichment(spark, tmp_path / "live", ["json"]).catch_up(stream)
    store = DailyStore(spark, tmp_path / "compact")
    for _ in range(2):
        store.compact(job.files["json"])
        assert_same_rows(store.read().drop("created_date"), job.read())
    assert (
        len(store.read().inputFiles())
        == store.read().select("created_date").distinct().count()
    )


def test_streaming_job_resumes_after_compaction(spark, tmp_path):
    job = Enrichment(spark, tmp_path / "live", ["json"])
    store = DailyStore(spark, tmp_path / "compact")
    for batch in (
        [ticket(1), ticket(2, MONDAY + DAY)],
        [ticket(2, MONDAY + DAY), None],
    ):
        append_parquet_file(
            tmp_path, "ticket_messages", [make_message(0, row) for row in batch]
        )
        job.catch_up(stream_table(spark, tmp_path, "ticket_messages"))
        store.compact(job.files["json"])
    assert store.read().count() == 4
    assert_same_rows(store.read().drop("created_date"), job.read())


def test_files_are_not_recompacted_after_version_is_superseded(spark, tmp_path):
    job = Enrichment(spark, tmp_path / "live", ["json"])
    store = DailyStore(spark, tmp_path / "compact")
    store.table.keep_versions = 0
    for number in range(3):
        append_parquet_file(
            tmp_path, "ticket_messages", [make_message(number, ticket(number))]
        )
        job.catch_up(stream_table(spark, tmp_path, "ticket_messages"))
        store.compact(job.files["json"])
    assert_same_rows(store.read().drop("created_date"), job.read())
    assert not store.table.superseded()


def test_compaction_keeps_full_layers_and_rewrites_only_last_small_layer(
    spark, tmp_path
):
    job = Enrichment(spark, tmp_path / "live", ["json"])
    store = DailyStore(spark, tmp_path / "compact")
    store.table.keep_versions = 0
    for number, full_layer_bytes in enumerate([1, 1, 10**9]):
        append_parquet_file(
            tmp_path,
            "ticket_messages",
            [make_message(0, ticket(number)), make_message(1, None)],
        )
        job.catch_up(stream_table(spark, tmp_path, "ticket_messages"))
        store.compact(job.files["json"], full_layer_bytes, files_at_once=1)
    reopened_table = VersionedTable.open(spark, tmp_path / "compact")
    assert list(reopened_table.layers().values()) == [[0, 2], [0, 2]]
    assert not reopened_table.superseded()
    assert_same_rows(reopened_table.read().drop("created_date"), job.read())


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, awkward_data, tmp_path, monkeypatch
):
    job = Enrichment(spark, tmp_path / "live", ["json"]).catch_up(
        stream_table(spark, awkward_data, "ticket_messages")
    )
    monkeypatch.setattr(
        daily_store, "with_created_time", lambda df: with_created_time(df).dropna()
    )
    store = DailyStore(spark, tmp_path / "compact")
    with pytest.raises(Exception, match="rows instead of"):
        store.compact(job.files["json"])
    assert store.read().isEmpty()


def test_sketch_load_is_idempotent_and_merges_late_data(spark, tmp_path):
    store = CustomerSketches(spark, tmp_path)
    store.add(
        create_df(
            spark,
            [ticket(customer_id="A"), ticket(at=MONDAY - 3 * DAY, customer_id="B")],
        ),
        20260302,
    )
    for _ in range(2):
        store.add(
            create_df(spark, [ticket(customer_id="A"), ticket(customer_id="")]),
            20260309,
        )
    rolling_df = store.rolling().drop("support_team")
    assert_same_rows(
        rolling_df, [(date(2026, 2, 27), 1, 1, 1), (MONDAY.date(), 3, 2, 3)]
    )
    assert_same_rows(
        store.between(MONDAY.date(), date(2026, 3, 31)), [("TechSupport_Tier2", 2)]
    )


def test_replay_selects_and_records_offset_ranges(spark, tmp_path):
    hours_by_partition = {0: [-1, 0, -2, 24, 1], 1: [-1], 2: [5, 6]}
    messages = [
        make_message(
            10 + index, ticket(), MONDAY + hour * HOUR, msg_partition=partition
        )
        for partition, arrival_hours in hours_by_partition.items()
        for index, hour in enumerate(arrival_hours)
    ]
    replay = ReplayStore(spark, tmp_path)
    replayed_df = replay.run(
        create_df(spark, messages, "ticket_messages"), MONDAY, MONDAY + DAY
    )
    assert_same_rows(
        replayed_df.select("msg_partition", "msg_offset"),
        [(0, 11), (0, 12), (2, 10), (2, 11)],
    )
    assert_same_rows(replay.ranges.read(), [(0, 11, 13), (2, 10, 12)])


def test_replay_rejects_streaming_job_directory(spark, tmp_path):
    (tmp_path / "_checkpoint").mkdir()
    with pytest.raises(ValueError, match="streaming job"):
        ReplayStore(spark, tmp_path)


def test_reconciliation_stores_topic_only_tickets(spark, tmp_path):
    shared = ticket(1, request=None)
    edited = ticket(2, priority="HIGH")
    messages = create_df(
        spark,
        [make_message(0, row) for row in (shared, edited, edited, None)],
        "ticket_messages",
    )
    older = ticket(3, datetime(2026, 1, 5, tzinfo=UTC))
    daily_counts = reconcile(
        messages, create_df(spark, [shared, ticket(2), older]), tmp_path
    )
    assert_same_rows(
        daily_counts, [(MONDAY.date(), 1, 1, 1), (date(2026, 1, 5), 0, 0, 1)]
    )
    missing_df = VersionedTable(spark, tmp_path, TICKET_SCHEMA).read()
    assert_same_rows(missing_df, [[edited[name] for name in TICKET_FIELDS]])


def test_warehouse_surrogate_keys_are_stable_and_failed_load_leaves_no_orphan_facts(
    spark, tmp_path
):
    first = ticket(1, customer_id="CUST-5")
    second = ticket(1, customer_id="CUST-3", created_at="hier")
    TicketWarehouse(spark, tmp_path).load(
        create_df(spark, [first, first, ticket(priority="P1")])
    )
    initial_rows = collect_sorted_rows(TicketWarehouse(spark, tmp_path).read())

    failing_warehouse = TicketWarehouse(spark, tmp_path)
    failing_warehouse.facts.append = Mock(side_effect=OSError("machine lost"))
    with pytest.raises(OSError, match="machine lost"):
        failing_warehouse.load(create_df(spark, [second]))
    assert collect_sorted_rows(failing_warehouse.read()) == initial_rows

    TicketWarehouse(spark, tmp_path).load(
        create_df(spark, [first, second, ticket(2, customer_id="CUST-1")])
    )
    facts = (
        TicketWarehouse(spark, tmp_path)
        .read()
        .select("customer_id", "customer_key", "date_key", "run_no")
    )
    assert_same_rows(
        facts, [("CUST-5", 1, 1, 1), ("CUST-3", 2, 2, 2), ("CUST-1", 3, 1, 2)]
    )


def test_warehouse_load_extracts_and_ranks_categories_and_dates_in_one_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "ticketloom.jobs.warehouse.with_rank", with_rank_spy := Mock(wraps=with_rank)
    )
    append_parquet_file(
        tmp_path,
        "tickets",
        (ticket(n, customer_id=f"CUST-{n % 20}") for n in range(20_000)),
    )
    warehouse = TicketWarehouse(spark, tmp_path / "warehouse")
    tickets = read_table(spark, tmp_path, "tickets")
    # Expect one scan of the input and three of the new facts: for customers, for categories and dates, and to write.
    assert (
        4 * 20_000
        <= count_input_rows(spark, lambda: warehouse.load(tickets))
        < 4.5 * 20_000
    )
    assert with_rank_spy.call_count == 2


def test_warehouse_load_without_new_facts_skips_dimension_reads_and_increments_run_number(
    spark, tmp_path
):
    TicketWarehouse(spark, tmp_path).load(create_df(spark, []))
    assert TicketWarehouse(spark, tmp_path).read().isEmpty()
    TicketWarehouse(spark, tmp_path).load(create_df(spark, [ticket(1)]))

    warehouse = TicketWarehouse(spark, tmp_path)
    for dimension in warehouse.dimensions:
        dimension.members.read = Mock(wraps=dimension.members.read)
    warehouse.load(create_df(spark, [ticket(1), ticket(2, customer_id=None)]))

    TicketWarehouse(spark, tmp_path).load(create_df(spark, [ticket(3)]))
    assert_same_rows(
        TicketWarehouse(spark, tmp_path).read().select("run_no", "customer_run_no"),
        [(2, 2), (4, 2)],
    )
    assert not any(dimension.members.read.called for dimension in warehouse.dimensions)


def test_nulls_duplicates_and_repeated_ids_create_no_spurious_dimension_members(
    spark, tmp_path
):
    def collect_dimension_members():
        return [
            collect_sorted_rows(dimension.members.read())
            for dimension in warehouse.dimensions
        ]

    warehouse = TicketWarehouse(spark, tmp_path)
    edge_cases = [
        ticket(1),
        ticket(1),
        ticket(1, priority="HIGH"),
        *(ticket(2, **{name: None}) for name in TICKET_FIELDS),
    ]
    customers = [(1, 1, "CUST-1000")]
    dates = [(1, 1, MONDAY.date())]
    team = "TechSupport_Tier2"
    categories = [
        (1, 1, "TECHNICAL", "HIGH", team, 6),
        (2, 1, "TECHNICAL", "LOW", team, 48),
    ]
    warehouse.load(create_df(spark, edge_cases))
    assert collect_dimension_members() == [customers, categories, dates]

    warehouse.load(
        create_df(
            spark, [*edge_cases, ticket(1, created_at="hier"), ticket(1, created_at="")]
        )
    )
    assert collect_dimension_members() == [
        customers,
        categories,
        [*dates, (2, 2, None)],
    ]
    assert_same_rows(
        warehouse.read().select("category_key", "date_key"),
        [(1, 1), (2, 1), (2, 2), (2, 2)],
    )
