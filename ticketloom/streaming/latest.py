"""Streaming upserts of the latest ticket per message key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.model import (
    POSITION_FIELDS,
    POSITION_SCHEMA,
    ROUTED_FIELDS,
    ROUTED_SCHEMA,
)
from ticketloom.operators.enrichment import route
from ticketloom.operators.ordering import top_per_key
from ticketloom.operators.validation import decode_and_validate
from ticketloom.streaming.base import MicroBatchJob
from ticketloom.workspace import cached

DEFAULT_BUCKETS = 64

_KEY_SCHEMA = f"bucket int, msg_key binary, msg_timestamp timestamp, {POSITION_SCHEMA}"


class LatestTickets(MicroBatchJob):
    """Maintain a table of the latest valid ticket per message key, treating null payloads as tombstones.

    The table is hash-partitioned by key into `buckets` partitions, and each batch rewrites only the affected ones.
    Tombstones are retained in a separate table so that an older message cannot restore a deleted ticket.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, root, layout=f"{buckets}-buckets")
        self.buckets = buckets
        self.tickets = self._table(
            "tickets", f"{_KEY_SCHEMA}, {ROUTED_SCHEMA}", partition_by="bucket"
        )
        self.deletions = self._table("deletions", _KEY_SCHEMA, partition_by="bucket")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            route(decode_and_validate(stream.filter(F.octet_length("msg_key") > 0)))
            .withColumn("deleted", F.col("msg_value").isNull())
            .filter(F.col("deleted") | F.col("reject_reason").isNull())
            .withColumn(
                "bucket", F.pmod(F.xxhash64("msg_key"), F.lit(self.buckets)).cast("int")
            )
            .select(*self.tickets.schema.names, "deleted")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.tickets.is_published(batch_id):
            return
        with cached(batch):
            self.deletions.merge(batch.filter("deleted"), _get_latest_per_key, batch_id)
            affected_buckets = self.tickets.partitions_of(batch)
            upserts = self.tickets.read(affected_buckets).unionByName(
                batch.filter(~F.col("deleted")).drop("deleted")
            )
            tombstones = self.deletions.read(affected_buckets).withColumn(
                "deleted", F.lit(True)
            )
            latest_records = _get_latest_per_key(
                upserts.unionByName(tombstones, allowMissingColumns=True)
            )
            self.tickets.refresh(
                affected_buckets,
                latest_records.filter(F.col("deleted").isNull()),
                batch_id,
            )

    def read(self) -> DataFrame:
        record_key = F.make_valid_utf8(F.col("msg_key").cast("string")).alias(
            "record_key"
        )
        return self.tickets.read().select(record_key, *POSITION_FIELDS, *ROUTED_FIELDS)


def _get_latest_per_key(changes: DataFrame) -> DataFrame:
    newest_first = [F.desc(name) for name in ("msg_timestamp", *POSITION_FIELDS)]
    return top_per_key(changes, ["msg_key"], newest_first, 1, "_rank").drop("_rank")
