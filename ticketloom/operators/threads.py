"""Build threads and follow-up chains from the ticket ids mentioned in request text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import floor_div
from ticketloom.functions.text import mentioned_ids
from ticketloom.functions.times import SECOND, micros, micros_between
from ticketloom.model import TICKET_PREFIX
from ticketloom.operators.enrichment import filter_timestamped_tickets
from ticketloom.operators.graph import connected_components, find_roots
from ticketloom.operators.joins import join_skewed
from ticketloom.workspace import materialize


def _extract_mentions(tickets: DataFrame) -> DataFrame:
    """Return the distinct pairs of `ticket_id` and mentioned id (`mentions`)."""
    return materialize(
        tickets.filter(F.col("request").contains(TICKET_PREFIX))
        .select("ticket_id", F.explode(mentioned_ids("request")).alias("mentions"))
        .distinct(),
        "mentions",
    )


def _filter_linked_tickets(tickets: DataFrame, mentions: DataFrame) -> DataFrame:
    """Keep tickets that are the source or target of a mention. Most are neither and need no further processing."""
    linked_ids = mentions.select(
        F.explode(F.array("ticket_id", "mentions")).alias("ticket_id")
    ).distinct()
    return join_skewed(tickets, linked_ids, ["ticket_id"], "left_semi")


def find_threads(tickets: DataFrame) -> DataFrame:
    """Return each ticket id with the minimum id and size of its thread (connected component of the mention graph)."""
    tickets_with_id = tickets.filter(F.col("ticket_id").isNotNull())
    ticket_ids = tickets_with_id.select("ticket_id").distinct()
    mentions = _extract_mentions(tickets_with_id)
    linked_ids = (
        _filter_linked_tickets(tickets_with_id, mentions).select("ticket_id").distinct()
    )
    edges = join_skewed(mentions, linked_ids.toDF("mentions"), ["mentions"]).toDF(
        "source", "target"
    )
    members = materialize(
        connected_components(edges).toDF("ticket_id", "component"), "thread-members"
    )
    thread_stats = members.groupBy("component").agg(
        F.min("ticket_id").alias("least"), F.count("*").alias("size")
    )
    return ticket_ids.join(
        join_skewed(members, thread_stats, ["component"]), "ticket_id", "left"
    ).select(
        "ticket_id",
        F.coalesce("least", "ticket_id").alias("thread_id"),
        F.coalesce("size", F.lit(1)).alias("thread_size"),
    )


def trace_follow_ups(tickets: DataFrame) -> DataFrame:
    """Return each follow-up with its parent, root ticket, chain depth and time elapsed since the root.

    A ticket's parent is the latest of the earlier tickets that it mentions. Parents are strictly earlier, so
    chains cannot contain cycles.
    """
    timestamped = filter_timestamped_tickets(
        tickets.filter(F.col("ticket_id").isNotNull())
    )
    mentions = _extract_mentions(timestamped)
    created_times = materialize(
        _filter_linked_tickets(timestamped, mentions)
        .groupBy("ticket_id")
        .agg(F.min("created_time").alias("raised_at")),
        "raised",
    )
    edges = (
        mentions.transform(join_skewed, created_times, ["ticket_id"])
        .transform(
            join_skewed, created_times.toDF("mentions", "mentioned_at"), ["mentions"]
        )
        .filter(F.col("mentioned_at") < F.col("raised_at"))
        .groupBy(F.col("ticket_id").alias("node"))
        .agg(
            F.max_by("mentions", F.struct("mentioned_at", "mentions")).alias("parent"),
            F.min(micros_between("mentioned_at", "raised_at")).alias("length"),
        )
    )
    parents = materialize(edges, "parents")
    return (
        parents.drop("length")
        .join(find_roots(parents), "node")
        .select(
            F.col("node").alias("ticket_id"),
            F.col("parent").alias("parent_id"),
            F.col("root").alias("root_id"),
            F.col("steps").alias("chain_depth"),
            floor_div(F.col("length"), micros(SECOND)).alias("age_seconds"),
        )
    )
