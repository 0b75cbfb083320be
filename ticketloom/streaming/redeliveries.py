"""Streaming deduplication of messages redelivered by producer retries."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.functions.columns import digest
from ticketloom.functions.times import micros
from ticketloom.model import ENRICHED_SCHEMA, TICKET_FIELDS
from ticketloom.operators.enrichment import enrich
from ticketloom.operators.validation import filter_valid, decode_and_validate
from ticketloom.sinks.files import FileSink
from ticketloom.streaming.base import StreamJob

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str], remember: timedelta | None = None
) -> DataFrame:
    """Emit the first occurrence of each distinct combination of `columns`.

    The state store holds a 32-byte digest per combination, indefinitely or for at least `remember` of processing
    time. Late rows are not dropped in either case. Each task deduplicates locally before the shuffle, so that
    a heavily duplicated row does not cause skew in the partition that owns its digest.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("_digest")
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    # Hash timestamps as epoch microseconds: strings depend on the session time zone and are ambiguous when DST ends.
    values = (
        F.unix_micros(name) if dtype == "timestamp" else name
        for name, dtype in stream.select(*columns).dtypes
    )
    hashed_df = stream.select(*columns, digest(*values).alias("_digest"))
    locally_deduped_df = hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
    if remember is None:
        return locally_deduped_df.dropDuplicates(["_digest"]).select(*columns)
    return (
        locally_deduped_df.withColumn("_seen_at", F.current_timestamp())
        .withWatermark("_seen_at", f"{micros(remember)} microseconds")
        .dropDuplicatesWithinWatermark(["_digest"])
        .select(*columns)
    )


class DistinctTickets(StreamJob):
    """Deduplicate and store valid tickets. All six fields form the deduplication key, since IDs can collide.

    By default duplicates are detected however far apart they arrive; set `remember` to limit state retention.
    """

    preferred_settings = ROCKSDB_STATE_CONFIG

    def __init__(
        self, spark: SparkSession, root: str, remember: timedelta | None = None
    ) -> None:
        super().__init__(spark, root)
        self.remember = remember
        self.tickets = FileSink(spark, f"{self.root}/tickets", ENRICHED_SCHEMA)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        deduped_df = deduplicate_stream(
            filter_valid(decode_and_validate(stream)), TICKET_FIELDS, self.remember
        )
        return [self.tickets.writer(enrich(deduped_df), self.checkpoint)]

    def read(self) -> DataFrame:
        return self.tickets.read()
