"""Stateless streaming jobs: enrichment, validation, dispatch and point-in-time rule lookups."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.model import (
    ENRICHED_FIELDS,
    ENRICHED_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_FIELDS,
    POSITION_SCHEMA,
)
from ticketloom.operators.enrichment import enrich, with_created_time
from ticketloom.operators.records import decode
from ticketloom.operators.rules import SLA_RULES, apply_rules
from ticketloom.operators.validation import (
    filter_valid,
    filter_rejected,
    decode_and_validate,
)
from ticketloom.sinks.console import console_writer
from ticketloom.sinks.files import FILE_FORMATS, FileSink
from ticketloom.sinks.folders import Folder
from ticketloom.sources.tables import SCHEMAS
from ticketloom.streaming.base import MicroBatchJob, StreamJob
from ticketloom.workspace import cached

SINKS = (*FILE_FORMATS, "console")
DEFAULT_SINKS = ("json", "console")

_TICKET_WITH_POSITION_SCHEMA = f"{POSITION_SCHEMA}, {ENRICHED_SCHEMA}"


class Enrichment(StreamJob):
    """Decode and enrich every message, and append it to the selected JSON Lines, Parquet and console sinks.

    Nothing is filtered or deduplicated: a malformed payload is stored as six nulls with the default team and
    SLA. Files are written to `<root>/json` and `<root>/parquet`. Each sink runs as a separate query with its own
    checkpoint and `processed_at`, so a slow sink does not block the others; a failure in one stops them all.
    The console prints every ticket unless `preview` limits the number of rows per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sinks: Sequence[str] = DEFAULT_SINKS,
        now: datetime | None = None,
        preview: int | None = None,
    ) -> None:
        super().__init__(spark, root)
        if not sinks or not set(sinks) <= set(SINKS):
            raise ValueError(f"Choose one or more sinks of {SINKS}, not {sinks}.")
        self.now = now
        self.preview = preview
        self.prints = "console" in sinks
        self.files = {
            name: FileSink(spark, f"{self.root}/{name}", ENRICHED_SCHEMA, name)
            for name in sinks
            if name in FILE_FORMATS
        }

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        formats = [
            name for name in FILE_FORMATS if Folder(spark, f"{root}/{name}").exists()
        ]
        return cls(spark, root, formats) if formats else super().open(spark, root)

    def tickets_of(self, messages: DataFrame) -> DataFrame:
        """Decode and enrich messages into the nine columns written to every sink."""
        return enrich(decode(messages), now=self.now).select(*ENRICHED_FIELDS)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        tickets = self.tickets_of(stream)
        writers = [
            sink.writer(tickets, self._checkpoint_of(name))
            for name, sink in self.files.items()
        ]
        if self.prints:
            writers.append(
                console_writer(tickets, self._checkpoint_of("console"), self.preview)
            )
        return writers

    def read(self) -> DataFrame:
        """Read the tickets from the first file sink."""
        if not self.files:
            raise ValueError("The job only prints; it stores nothing.")
        return next(iter(self.files.values())).read()

    def stored_counts(self) -> DataFrame:
        """Count rows and non-null ticket IDs by file sink, team and SLA, to reconcile the sinks."""
        sink_outputs = (
            sink.read().withColumn("sink", F.lit(name))
            for name, sink in self.files.items()
        )
        return (
            reduce(DataFrame.unionByName, sink_outputs)
            .groupBy("sink", "support_team", "sla_hours")
            .agg(
                F.count("*").alias("n_rows"),
                F.count("ticket_id").alias("total_tickets"),
            )
        )

    def _checkpoint_of(self, sink_name: str) -> str:
        return (
            self.checkpoint if sink_name == "json" else f"{self.checkpoint}/{sink_name}"
        )


class Quarantine(MicroBatchJob):
    """Enrich and store valid tickets, and quarantine invalid messages with their raw payload and reject reason."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.clean = self._append_store("clean", _TICKET_WITH_POSITION_SCHEMA)
        self.rejects = self._append_store(
            "quarantine", f"{MESSAGE_SCHEMA}, ticket_id string, reject_reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected_payload = F.when(
            F.col("reject_reason").isNotNull(), F.col("msg_value")
        )
        return enrich(decode_and_validate(stream)).withColumn(
            "msg_value", rejected_payload
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.clean.append(filter_valid(batch), batch_id)
            self.rejects.append(filter_rejected(batch), batch_id)

    def read(self) -> DataFrame:
        """Return the union of both stores, one row per message, with missing columns filled with nulls."""
        return self.clean.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )


class TeamDispatcher(MicroBatchJob):
    """Write each message to its team's directory, `<root>/<team>`, which can be read independently.

    A partitioned file sink is unsuitable because its commit log is in the parent directory: a team reading only
    its own partition would also see uncommitted files from failed tasks.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.inboxes = self._split_store(
            "", _TICKET_WITH_POSITION_SCHEMA, by="support_team"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return enrich(decode(stream)).select(*POSITION_FIELDS, *ENRICHED_FIELDS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.inboxes.append(batch, batch_id, rebalance=False)

    def read(self) -> DataFrame:
        return self.inboxes.read()


class PointInTimeSlaEnrichment(MicroBatchJob):
    """Store each message with the SLA from the rule in effect at the ticket's creation time.

    The Parquet table at `rules_path` is reloaded for each batch, so new rules apply without a restart. Without
    `rules_path` the job is read-only.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules_path: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.rules_path = rules_path
        self.tickets = self._append_store(
            "tickets", f"{_TICKET_WITH_POSITION_SCHEMA}, rule_id bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.rules_path is None:
            raise ValueError("The job needs a table of rules to run.")
        return with_created_time(enrich(decode(stream))).select(
            *POSITION_FIELDS, *ENRICHED_FIELDS, "created_time"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rules = self.spark.read.schema(SCHEMAS["sla_rules"]).parquet(self.rules_path)
        self.tickets.append(apply_rules(batch, rules, SLA_RULES), batch_id)

    def read(self) -> DataFrame:
        return self.tickets.read()
