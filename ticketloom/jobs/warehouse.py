"""Incrementally load enriched tickets into a star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.columns import digest, first_match
from ticketloom.model import ROUTED_FIELDS, TICKET_FIELDS
from ticketloom.operators.enrichment import route, with_created_time
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import with_rank
from ticketloom.operators.validation import filter_valid, validate
from ticketloom.sinks.stores import AppendStore
from ticketloom.workspace import materialize, materialize_partitions


class Dimension:
    """An append-only dimension table.

    Each member has a stable surrogate key, starting at 1, and the number of the run that inserted it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        natural_key: Sequence[str],
    ) -> None:
        self.key = f"{name}_key"
        self.run_no = f"{name}_run_no"
        self.identity = list(natural_key)
        self.members = AppendStore(
            spark, f"{root}/{name}", f"{self.key} bigint, {self.run_no} int, {schema}"
        )
        self.name, self.columns = name, self.members.schema.names[2:]

    def add_members_of(self, tickets: DataFrame, run_no: int) -> None:
        """Insert the members referenced by `tickets` that are not yet in the dimension."""
        incoming_df = tickets.select(*self.columns).distinct()
        new_members_df = materialize(
            join_skewed(incoming_df, self.members.read(), self.identity, "left_anti"),
            "new-members",
        )
        if not new_members_df.isEmpty():
            self.append(with_rank(new_members_df, [], self.identity, "rank"), run_no)

    def append(self, new_members_df: DataFrame, run_no: int) -> None:
        """Append new members, assigning surrogate keys by adding their 1-based `rank` to the current maximum key."""
        surrogate_key = F.col("rank") + self.members.read().count()
        self.members.append(
            new_members_df.withColumns(
                {self.key: surrogate_key, self.run_no: F.lit(run_no)}
            ),
            self.members.next_batch_id(),
        )


def _batch_add_members(
    dimensions: Sequence[Dimension], tickets: DataFrame, run_no: int
) -> None:
    """Insert new members into several dimensions, like `add_members_of`, with a single scan, join and ranking.

    Each row includes the columns of every dimension, so use this only for dimensions that stay small.
    """
    natural_keys = [name for dim in dimensions for name in dim.identity]
    grouping_sets = [dim.columns for dim in dimensions]
    dimension_name = first_match(
        {dim.name: F.grouping(dim.identity[0]) == 0 for dim in dimensions}
    ).alias("dimension")
    incoming_df = tickets.groupingSets(
        grouping_sets, *(name for columns in grouping_sets for name in columns)
    ).agg(dimension_name)
    dimension_dfs = (
        dim.members.read().withColumn("dimension", F.lit(dim.name))
        for dim in dimensions
    )
    existing_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        dimension_dfs,
    )
    new_members_df = materialize(
        join_skewed(
            incoming_df, existing_df, ["dimension", *natural_keys], "left_anti"
        ),
        "new-members",
    )
    if not new_members_df.isEmpty():
        ranked_members = materialize_partitions(
            with_rank(new_members_df, ["dimension"], natural_keys, "rank"),
            "dimension",
            "ranked-members",
        )
        for dimension in dimensions:
            if dimension.name in ranked_members.parts():
                dimension.append(ranked_members.read([dimension.name]), run_no)


class TicketWarehouse:
    """A star schema with one fact row per distinct valid ticket, and customer, category and creation date dimensions.

    All four tables are plain Parquet. Dimension members are published before the facts that reference them, so
    an interrupted run leaves at most some unreferenced members, which the next run reuses.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        category_schema = (
            "request_type string, priority string, support_team string, sla_hours int"
        )
        self.dimensions = (
            Dimension(spark, root, "customer", "customer_id string", ["customer_id"]),
            Dimension(
                spark, root, "category", category_schema, ["request_type", "priority"]
            ),
            Dimension(spark, root, "date", "created_date date", ["created_date"]),
        )
        self.facts = AppendStore(
            spark,
            f"{root}/facts",
            "ticket_digest binary, ticket_id string, created_at string, request string, "
            "customer_key bigint, category_key bigint, date_key bigint, run_no int",
        )

    def load(self, tickets: DataFrame) -> None:
        """Insert the valid tickets that are not yet in the warehouse as a new run. Runs are numbered from 1."""
        batch_id = self.facts.next_batch_id()
        valid_df = filter_valid(validate(tickets)).select(
            *TICKET_FIELDS, digest(*TICKET_FIELDS).alias("ticket_digest")
        )
        unmatched_df = join_skewed(
            valid_df,
            self.facts.read().select("ticket_digest"),
            ["ticket_digest"],
            "left_anti",
        )
        new_tickets_df = facts_df = materialize(
            with_created_time(route(unmatched_df.distinct())), "new-facts"
        )
        if new_tickets_df.isEmpty():
            # Commit an empty batch so that the run number still advances.
            self.facts.append(self.facts.read(batches=[]), batch_id)
            return
        customer_dim, category_dim, date_dim = self.dimensions
        customer_dim.add_members_of(new_tickets_df, batch_id + 1)
        _batch_add_members([category_dim, date_dim], new_tickets_df, batch_id + 1)
        for dimension in self.dimensions:
            key_lookup_df = dimension.members.read().select(
                *dimension.identity, dimension.key
            )
            facts_df = join_skewed(facts_df, key_lookup_df, dimension.identity)
        self.facts.append(facts_df.withColumn("run_no", F.lit(batch_id + 1)), batch_id)

    def read(self) -> DataFrame:
        """Return all facts joined to their dimensions.

        Fact files are listed first, so a concurrent load cannot cause the joins to drop rows.
        """
        joined_df = self.facts.read()
        for dimension in self.dimensions:
            joined_df = join_skewed(
                joined_df, dimension.members.read(), [dimension.key]
            )
        surrogate_keys = (dimension.key for dimension in self.dimensions)
        return joined_df.select(
            *ROUTED_FIELDS, "created_date", *surrogate_keys, "run_no", "customer_run_no"
        )
