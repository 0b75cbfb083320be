"""What the streaming jobs store from one batch to the next. Corrupted payloads are made up for the tests."""

import json
from collections import Counter
from datetime import timedelta
from itertools import count
from random import Random

import pytest

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_same_rows,
    get_data_file_mtimes,
    make_message,
    ticket,
)
from ticketloom.functions.times import DAY, HOUR, MINUTE
from ticketloom.session import unless_configured
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.sources.exports import stream_exports
from ticketloom.sources.tables import stream_table, table_path
from ticketloom.streaming.counts import HeavyCustomers, HourlyCounts, RunningCounts
from ticketloom.streaming.enrichment import (
    PointInTimeSlaEnrichment,
    Quarantine,
    TeamDispatcher,
)
from ticketloom.streaming.escalations import Escalations
from ticketloom.streaming.expiry import ExpiryNotices
from ticketloom.streaming.intake import FileIngestion
from ticketloom.streaming.latest import LatestTickets
from ticketloom.streaming.redeliveries import DistinctTickets
from ticketloom.streaming.sensors import SensorExport
from ticketloom.streaming.sessions import CustomerSessions
from ticketloom.streaming.surges import UrgentSurges

MIDNIGHT = MONDAY.replace(hour=0)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "job"


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs a job on a new batch of messages and returns its stored output."""
    offsets = count()

    def run_batch(job, *messages):
        append_parquet_file(
            tmp_path,
            "ticket_messages",
            [row | {"msg_offset": next(offsets)} for row in messages],
        )
        return job.catch_up(stream_table(spark, tmp_path, "ticket_messages")).read()

    return run_batch


def sent(number=1, at=MONDAY, arrival=None, **fields):
    """Build a ticket message. The arrival time defaults to the ticket's creation time."""
    return make_message(0, ticket(number, at, **fields), arrival or at)


def test_quarantine_stores_raw_rejects_and_enriched_valid_tickets(spark, root, feed):
    job = Quarantine(spark, root)
    feed(job, sent(), make_message(0, b"\xff{", msg_key=b"\xfe"))
    assert_same_rows(
        job.clean.read().select("msg_offset", "support_team"),
        [(0, "TechSupport_Tier2")],
    )
    rejects = job.rejects.read().select(
        "msg_offset", "msg_key", "msg_value", "reject_reason"
    )
    assert_same_rows(rejects, [(1, b"\xfe", b"\xff{", "malformed_json")])


def test_team_output_is_readable_as_plain_parquet(spark, root, feed):
    feed(TeamDispatcher(spark, root), sent(1, request_type="BUG"), sent(2))
    team_df = spark.read.parquet(str(root / "DevOps_Squad"))
    assert_same_rows(
        team_df.select("ticket_id", "support_team"), [("TCK-00000001", "DevOps_Squad")]
    )


def test_new_sla_rule_applies_from_next_batch(spark, root, feed, tmp_path):
    append_parquet_file(tmp_path, "sla_rules", [])
    job = PointInTimeSlaEnrichment(spark, root, table_path(tmp_path, "sla_rules"))
    feed(job, sent())
    append_parquet_file(
        tmp_path,
        "sla_rules",
        [dict(rule_id=9, priority="LOW", target_hours=72, valid_from=MONDAY)],
    )
    stored_df = feed(job, sent(), sent(at=MONDAY - MICROSECOND)).select(
        "msg_offset", "rule_id", "sla_hours"
    )
    assert_same_rows(stored_df, [(0, None, 48), (1, 9, 72), (2, None, 48)])


def test_running_counts_publish_full_snapshot_after_each_batch(spark, root, feed):
    job = RunningCounts(spark, root)
    assert_same_rows(
        feed(job, sent()).select("priority", "total_tickets"), [("LOW", 1)]
    )
    snapshot = feed(job, sent(priority="HIGH"))
    assert_same_rows(
        snapshot.select("priority", "total_tickets"), [("LOW", 1), ("HIGH", 1)]
    )


def test_late_future_and_unparseable_event_times_go_to_side_output(spark, root, feed):
    job = HourlyCounts(spark, root)
    deltas = [-DAY - MICROSECOND, -DAY, DAY, DAY + MICROSECOND]
    counts = feed(
        job,
        *(sent(at=MONDAY + delta, arrival=MONDAY) for delta in deltas),
        sent(created_at="hier"),
    )
    assert counts.count() == 2
    side_output_df = job.set_aside.read().select("msg_offset", "time_fault")
    assert_same_rows(side_output_df, [(0, "late"), (3, "future"), (4, "unreadable")])


@pytest.mark.parametrize("remember", [None, DAY])
def test_drops_duplicates_but_keeps_distinct_tickets_with_same_id(
    spark, root, feed, remember
):
    feed(DistinctTickets(spark, root, remember), sent(), sent())
    stored_df = feed(
        DistinctTickets(spark, root, remember),
        sent(arrival=MONDAY + 90 * DAY),
        sent(priority="HIGH"),
    )
    assert_same_rows(stored_df.select("priority"), [("LOW",), ("HIGH",)])


def test_small_upsert_is_immediately_visible_and_rewrites_only_affected_buckets(
    spark, root, feed
):
    job = LatestTickets(spark, root, buckets=8)
    feed(job, *map(sent, range(2000)))
    mtimes_before = get_data_file_mtimes(root / "tickets")
    feed(
        job,
        make_message(0, None, MONDAY + HOUR, msg_key=b"TCK-00000001"),
        sent(2, MONDAY + HOUR, priority="HIGH"),
    )

    priority_by_id = {
        row.ticket_id: row.priority
        for row in VersionedTable.open(spark, root / "tickets").read().collect()
    }
    assert (
        len(priority_by_id),
        priority_by_id.get("TCK-00000001"),
        priority_by_id["TCK-00000002"],
    ) == (1999, None, "HIGH")
    assert mtimes_before.items() <= get_data_file_mtimes(root / "tickets").items()
    assert len(job.tickets.changed_in(1)) <= 2 < len(job.tickets.changed_in(0))


def test_job_rejects_restart_with_different_partitioning(spark, root, feed):
    feed(ExpiryNotices(spark, root, period=DAY), sent(arrival=MONDAY + 3 * DAY))
    assert ExpiryNotices.open(spark, root).read().count() == 1
    with pytest.raises(ValueError, match="24-hour-periods"):
        feed(ExpiryNotices(spark, root))


@pytest.mark.parametrize("buckets", [1, 64])
def test_older_message_does_not_override_tombstone(spark, root, feed, buckets):
    job = LatestTickets(spark, root, buckets)
    assert feed(job, sent()).count() == 1
    assert feed(
        job, make_message(0, None, MONDAY + HOUR, msg_key=b"TCK-00000001")
    ).isEmpty()
    assert feed(job, sent(arrival=MONDAY + MINUTE)).isEmpty()
    assert (
        feed(job, sent(arrival=MONDAY + DAY, priority="HIGH")).first().priority
        == "HIGH"
    )


def test_late_ticket_merges_sessions_without_rewriting_older_partitions(
    spark, root, feed
):
    job = CustomerSessions(spark, root)
    timestamps = [MIDNIGHT - 5 * DAY, MIDNIGHT - 30 * MINUTE, MIDNIGHT + 30 * MINUTE]
    assert feed(job, *(sent(at=ts) for ts in timestamps)).count() == 3
    sessions = feed(job, sent(at=MIDNIGHT, priority="HIGH"))
    assert_same_rows(
        sessions.select("total_tickets", "tightest_sla_hours"), [(1, 48), (3, 6)]
    )
    assert sorted(job.pieces.partitions().values()) == [0, 0, 1]


@pytest.mark.parametrize(
    "job_type", [CustomerSessions, UrgentSurges, Escalations, ExpiryNotices]
)
@pytest.mark.side_by_side
def test_late_message_writes_at_most_two_time_partitions(spark, tmp_path, job_type):
    def run_batch(*messages):
        append_parquet_file(
            tmp_path,
            "ticket_messages",
            [row | {"msg_offset": next(offsets)} for row in messages],
        )
        job_type(spark, tmp_path / "job").catch_up(
            stream_table(spark, tmp_path, "ticket_messages")
        )

    offsets = count()
    run_batch(
        *(
            sent(day, MONDAY + day * DAY, priority="URGENT")
            for day in range(40)
            for _ in range(3)
        )
    )
    run_batch(sent(99, MONDAY - MINUTE))
    assert len({path.name for path in tmp_path.glob("job/*/version=0/period=*")}) >= 40
    assert (
        1 <= len({path.name for path in tmp_path.glob("job/*/version=1/period=*")}) <= 2
    )


def test_surge_is_retracted_when_tickets_after_midnight_lower_urgent_share(
    spark, root, feed
):
    job = UrgentSurges(spark, root)
    assert feed(job, *[sent(at=MIDNIGHT - MINUTE, priority="URGENT")] * 3).count() == 4
    (alert,) = feed(job, *[sent(at=MIDNIGHT)] * 5).collect()
    assert (
        alert.window_start.hour,
        alert.window_start.minute,
        alert.n_urgent,
        alert.n_customers,
    ) == (23, 0, 3, 1)


def test_detects_escalation_when_lower_priority_ticket_arrives_last(spark, root, feed):
    job = Escalations(spark, root)
    assert feed(job, sent(priority="URGENT")).isEmpty()
    assert feed(job, sent(at=MONDAY - DAY)).first().earlier_priority == "LOW"
    (escalation,) = feed(job, sent(at=MONDAY - DAY, priority="HIGH")).collect()
    assert escalation.earlier_priority == "HIGH"


def test_expiry_notice_is_emitted_when_stream_time_reaches_deadline(spark, root, feed):
    job = ExpiryNotices(spark, root)
    feed(job, sent(1))
    assert feed(job, make_message(0, b"ping", MONDAY + 2 * DAY - MINUTE)).isEmpty()
    feed(job, make_message(0, b"ping", MONDAY + 2 * DAY))
    final_df = feed(
        job, sent(1, arrival=MONDAY + 9 * DAY), sent(2, arrival=MONDAY + 9 * DAY)
    )
    notices = spark.read.parquet(str(root / "notices")).select("batch_id", "ticket_id")
    assert_same_rows(notices, [(2, "TCK-00000001"), (3, "TCK-00000002")])
    assert_same_rows(
        final_df.select("ticket_id", "arrived_expired"),
        [("TCK-00000001", False), ("TCK-00000002", True)],
    )


def test_stored_notices_are_independent_of_batch_order(spark, tmp_path):
    duplicates = [
        sent(arrival=MONDAY),
        sent(arrival=MONDAY + 3 * DAY) | {"msg_offset": 1},
    ]
    for name, batches in (("forth", duplicates), ("back", duplicates[::-1])):
        for row in batches:
            append_parquet_file(tmp_path / name, "ticket_messages", [row])
            ExpiryNotices(spark, tmp_path / name).catch_up(
                stream_table(spark, tmp_path / name, "ticket_messages")
            )
        notices = spark.read.parquet(str(tmp_path / name / "notices")).drop("batch_id")
        due_at = (MONDAY + 2 * DAY).replace(tzinfo=None)
        assert_same_rows(
            notices, [("TCK-00000001", "CUST-1000", "TechSupport_Tier2", due_at)]
        )


def test_out_of_order_duplicate_with_earlier_arrival_corrects_notice(spark, root, feed):
    job = ExpiryNotices(spark, root)
    assert feed(job, sent(arrival=MONDAY + 3 * DAY)).first().arrived_expired
    (notice,) = feed(job, sent(arrival=MONDAY)).collect()
    assert not notice.arrived_expired
    assert job.notices.read().count() == 1


@pytest.mark.parametrize("order", ["heavy first", "heavy last", "mixed"])
def test_detects_heavy_hitters_with_fewer_counters_than_customers(
    spark, root, feed, order
):
    customers = (
        ["flood"] * 700
        + ["just over"] * 151
        + ["under half"] * 74
        + [f"one-off {n}" for n in range(2075)]
    )
    true_counts = Counter(customers)
    if order == "heavy last":
        customers.reverse()
    elif order == "mixed":
        Random(0).shuffle(customers)

    job = HeavyCustomers(spark, root, min_share=0.05, counters=40)
    for start in range(0, 3000, 1000):
        heavy_hitters = feed(
            job, *(sent(customer_id=name) for name in customers[start : start + 1000])
        ).collect()
        assert job.summary.read().count() <= 41

    assert {row.customer_id for row in heavy_hitters} == {"flood", "just over"}
    assert all(
        row.n_total == 3000
        and 0 <= true_counts[row.customer_id] - row.est_messages <= 75
        for row in heavy_hitters
    )


def test_file_ingestion_numbers_lines_across_splits_and_loads_each_file_once(
    spark, root, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [json.dumps(ticket(number)) for number in range(300)]
    lines[120], lines[170], lines[290] = (
        " \t",
        "{coupé\rnet",
        json.dumps(ticket(priority="P1")),
    )
    (landing_dir / "été 100%+1.jsonl").write_text("\r\n".join(lines), newline="")

    with unless_configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        FileIngestion(spark, root).catch_up(stream_exports(spark, str(landing_dir)))
    (landing_dir / "second.jsonl").write_text(lines[0] + "\n")
    job = FileIngestion(spark, root).catch_up(stream_exports(spark, str(landing_dir)))

    expected_report = [
        ("été 100%+1.jsonl", 300, 1, 1, 1, 297, 171),
        ("second.jsonl", 1, 0, 0, 0, 1, None),
    ]
    assert_same_rows(job.read(), expected_report)
    assert job.tickets.read().count() == 298
    quarantined_df = job.quarantine.read().drop("file_name")
    assert_same_rows(
        quarantined_df,
        [(171, lines[170], "malformed_json"), (291, lines[290], "unknown_priority")],
    )


def test_sensor_export_cleans_valid_events_and_quarantines_invalid_events(
    spark, root, tmp_path
):
    reading = dict(
        event_id=1,
        ts=MONDAY,
        user_id=7,
        event_type=" heat",
        value=21.5,
        props='{"k": 3}',
    )
    invalid_cases = dict(
        missing_time={"ts": None},
        missing_device={"user_id": None},
        bad_value={"value": float("nan")},
    )
    append_parquet_file(
        tmp_path,
        "events",
        [
            reading,
            reading,
            *(reading | override for override in invalid_cases.values()),
        ],
    )
    job = SensorExport(spark, root).catch_up(stream_table(spark, tmp_path, "events"))
    assert_same_rows(
        job.readings.read().select("device_id", "event_type", "attributes"),
        [(7, "heat", {"k": "3"})],
    )
    assert {row.reject_reason for row in job.quarantine.read().collect()} == set(
        invalid_cases
    )


def test_sensor_deduplication_uses_watermark_only_when_retention_is_set(
    spark, root, awkward_data
):
    def has_watermark(job):
        stream = job.prepare(stream_table(spark, awkward_data, "events"))
        return "Watermark" in stream._jdf.queryExecution().analyzed().toString()

    assert not has_watermark(SensorExport(spark, root))
    assert has_watermark(SensorExport(spark, root, remember=DAY))
