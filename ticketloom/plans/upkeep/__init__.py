"""Ticket maintenance plans: merges, backfills, repairs, replays, reconciliation and warehouse loads."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import parse_instant
from ticketloom.jobs.cleaning import ValidatedTicketStore
from ticketloom.jobs.daily_store import DailyStore
from ticketloom.jobs.loading import merge_exports
from ticketloom.jobs.reconciliation import reconcile
from ticketloom.jobs.replay import ReplayStore
from ticketloom.jobs.warehouse import TicketWarehouse
from ticketloom.model import TICKET_FIELDS
from ticketloom.operators.rules import (
    SLA_RULES,
    TEAM_RULES,
    audit_rules,
    compute_change_impact,
)
from ticketloom.sources.tables import read_table
from ticketloom.workspace import new_folder


def _read_rule_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "routing_rules"), read_table(
        spark, data_dir, "sla_rules"
    )


def merge_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tickets from export files into the ticket table and return the merged result."""
    tickets = read_table(spark, data_dir, "tickets")
    lines = read_table(spark, data_dir, "ticket_files")
    return merge_exports(tickets, lines, new_folder(spark, "merged"))


def rule_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each manually entered rule against the tickets to find duplicate, overridden and unused rules."""
    tickets = read_table(spark, data_dir, "tickets")
    routing_rules, sla_rules = _read_rule_tables(spark, data_dir)
    return audit_rules(tickets, routing_rules, TEAM_RULES).unionByName(
        audit_rules(tickets, sla_rules, SLA_RULES)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical tickets whose team or SLA would change under the latest rules."""
    return compute_change_impact(
        read_table(spark, data_dir, "tickets"), *_read_rule_tables(spark, data_dir)
    )


def backfill_rule_change(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 3, 16),
    last_day: date = date(2026, 4, 12),
) -> DataFrame:
    """Store tickets partitioned by day, backfill a date range with effective-dated rules, and return all rows."""
    store = DailyStore(spark, new_folder(spark, "daily"))
    store.load(read_table(spark, data_dir, "tickets"))
    store.backfill(first_day, last_day, *_read_rule_tables(spark, data_dir))
    return store.read().drop("processed_at")


def repair_and_replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reprocess rejected tickets, returning each as recovered or with its final rejection reason."""
    store = ValidatedTicketStore(spark, new_folder(spark, "checked"))
    store.load(read_table(spark, data_dir, "tickets"))
    store.recover()
    return store.ever_rejected().select(
        *TICKET_FIELDS, "first_reason", "final_reason", "support_team", "sla_hours"
    )


def replay_topic_from_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 4, 6, tzinfo=UTC),
    end: datetime = datetime(2026, 4, 13, tzinfo=UTC),
) -> DataFrame:
    """Decode and enrich a time range of the topic again, for example to rebuild a lost week of output."""
    store = ReplayStore(spark, new_folder(spark, "replay"))
    return store.run(read_table(spark, data_dir, "ticket_messages"), start, end).drop(
        "processed_at"
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the table by day, reporting tickets found in both or in only one."""
    messages = read_table(spark, data_dir, "ticket_messages")
    tickets = read_table(spark, data_dir, "tickets")
    return reconcile(messages, tickets, new_folder(spark, "topic-only"))


def load_ticket_warehouse(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the star schema's facts after three loads: tickets before the cutoff, a full load, and a rerun."""
    tickets = read_table(spark, data_dir, "tickets")
    root = new_folder(spark, "warehouse")
    for batch_df in (
        tickets.filter(parse_instant("created_at") < F.lit(cutoff)),
        tickets,
        tickets,
    ):
        TicketWarehouse(spark, root).load(batch_df)
    return TicketWarehouse(spark, root).read()
