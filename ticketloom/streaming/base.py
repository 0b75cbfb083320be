"""Starting, watching and stopping streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from threading import Event
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketloom.session import unless_configured
from ticketloom.sinks.checkpoints import validate_checkpoint
from ticketloom.sinks.folders import Folder
from ticketloom.sinks.stores import AppendStore, PartitionedStore
from ticketloom.sinks.versioned import VersionedTable

_POLL_SECONDS = 0.2
_LAYOUT = "_layout"


def supervise(
    queries: Iterable[StreamingQuery], stop_event: Event | None = None
) -> None:
    """Block until all queries finish, one fails, `stop_event` is set or the process is interrupted; then stop them.

    Query failures propagate to the caller. `queries` may start each query lazily; if one fails to start, those
    already running are stopped.
    """
    with ExitStack() as cleanup:
        active_queries = []
        for query in queries:
            cleanup.callback(query.stop)
            active_queries.append(query)
        while active_queries and not (stop_event and stop_event.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


class StreamJob(ABC):
    """Base class for streaming jobs that write under `root` and resume from their checkpoint after a restart."""

    # Default Spark settings for the job's queries. Values already set on the session take precedence.
    preferred_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open a job that has already run under `root` to read its results."""
        job = cls(spark, root)
        if not Folder(spark, job.checkpoint).exists():
            raise FileNotFoundError(f"No streaming job has run under {root}.")
        return job

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not started."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def run(
        self, stream: DataFrame, stop_event: Event | None = None, **trigger: str | bool
    ) -> Self:
        """Process the stream until stopped. `trigger` takes Spark trigger options, e.g. `processingTime="1 minute"`."""
        with unless_configured(self.spark, self.preferred_settings):
            writers = (
                writer.trigger(**trigger) if trigger else writer
                for writer in self.writers(stream)
            )
            supervise((writer.start() for writer in writers), stop_event)
        return self

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available data that has not been processed yet, then return."""
        return self.run(stream, availableNow=True)


class MicroBatchJob(StreamJob):
    """Base class for single-query jobs that pass each micro-batch to `store` via `foreachBatch`.

    `layout` identifies the partitioning scheme of the job's tables. Resuming with a different layout raises an error.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, root: str, layout: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.layout = layout
        self._outputs: list[Folder] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. The same batch is replayed after a failure."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        validate_checkpoint(Folder(self.spark, self.checkpoint), self._outputs)
        if self.layout:
            self._keep_to_layout()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        return [writer.option("checkpointLocation", self.checkpoint)]

    @staticmethod
    def stored_layout(spark: SparkSession, root: str) -> str | None:
        """Return the layout recorded by the first run under `root`, if any."""
        return next(Folder(spark, f"{root}/{_LAYOUT}").entries(), None)

    def _keep_to_layout(self) -> None:
        if (existing_layout := self.stored_layout(self.spark, self.root)) not in (
            None,
            self.layout,
        ):
            raise ValueError(
                f"{self.root} is stored in {existing_layout}, not in {self.layout}."
            )
        Folder(self.spark, f"{self.root}/{_LAYOUT}/{self.layout}").create()

    def _append_store(self, name: str, schema: str) -> AppendStore:
        return AppendStore(self.spark, self._output_path(name), schema)

    def _split_store(self, name: str, schema: str, by: str) -> PartitionedStore:
        return PartitionedStore(self.spark, self._output_path(name), schema, by)

    def _table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self._output_path(name), schema, partition_by)

    def _output_path(self, name: str) -> str:
        folder = Folder(self.spark, f"{self.root}/{name}")
        self._outputs.append(folder)
        return folder.path
